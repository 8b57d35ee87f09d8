SELECT CAST(sum(CASE WHEN amount > 0 THEN 1 ELSE 0 END) AS BIGINT) AS purchases_count FROM leads
