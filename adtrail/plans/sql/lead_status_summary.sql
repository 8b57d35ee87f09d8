SELECT status_id, closing_reason, count(*) AS leads,
       count(*) FILTER (WHERE amount > 0) AS paid, CAST(sum(amount) AS BIGINT) AS revenue,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM leads GROUP BY 1, 2
