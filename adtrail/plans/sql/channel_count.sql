SELECT count(DISTINCT source) AS channel_count FROM sessions
