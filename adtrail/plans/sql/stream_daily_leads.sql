SELECT CAST(created_at AS DATE) AS created_date, count(*) AS leads,
       count(*) FILTER (WHERE amount > 0) AS purchases, CAST(sum(amount) AS BIGINT) AS revenue
FROM leads GROUP BY 1
