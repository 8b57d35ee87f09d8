SELECT CAST(sum(1) AS BIGINT) AS leads_count FROM leads
