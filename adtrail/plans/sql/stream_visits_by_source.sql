SELECT source, count(visitor_id) AS count_all, count(DISTINCT visitor_id) AS count_distinct
FROM sessions GROUP BY source
