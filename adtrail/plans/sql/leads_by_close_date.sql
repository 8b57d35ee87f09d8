WITH attributed AS ({attribution_inclusive})
SELECT CAST(created_at AS DATE) AS date_close, count(*) AS leads_count
FROM attributed WHERE lead_id IS NOT NULL GROUP BY 1
