WITH attributed AS ({attribution_inclusive})
SELECT CAST(date_diff('day', CAST(visit_date AS DATE), CAST(created_at AS DATE)) AS INTEGER) AS days_close,
       count(*) AS leads_count
FROM attributed WHERE lead_id IS NOT NULL GROUP BY 1
