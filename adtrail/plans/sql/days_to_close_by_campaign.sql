WITH attributed AS ({attribution_inclusive}),
days AS (
    SELECT utm_source, utm_medium, utm_campaign,
           date_diff('day', CAST(visit_date AS DATE), CAST(created_at AS DATE)) AS d
    FROM attributed WHERE lead_id IS NOT NULL AND visit_date IS NOT NULL
)
SELECT utm_source, utm_medium, utm_campaign, count(*) AS leads,
       CAST(min(d) AS INTEGER) AS min_days, CAST(max(d) AS INTEGER) AS max_days, avg(d) AS avg_days
FROM days GROUP BY 1, 2, 3
