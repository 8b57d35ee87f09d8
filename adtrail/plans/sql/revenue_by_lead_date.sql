WITH attributed AS ({attribution_inclusive})
SELECT CAST(created_at AS DATE) AS created_date, count(*) AS leads,
       count(*) FILTER (WHERE closing_reason = 'Успешно реализовано' OR status_id = 142) AS purchases,
       CAST(sum(amount) AS BIGINT) AS revenue
FROM attributed WHERE lead_id IS NOT NULL GROUP BY 1
