WITH attributed AS ({attribution_inclusive}),
funnel AS (
    SELECT CAST(CAST(visit_date AS DATE) AS VARCHAR) AS visit_date, utm_source, utm_medium, utm_campaign,
           count(visitor_id) AS visitors_count,
           count(lead_id) AS leads_count,
           count(*) FILTER (WHERE closing_reason = 'Успешно реализовано' OR status_id = 142) AS purchases_count,
           CAST(sum(amount) AS BIGINT) AS revenue
    FROM attributed
    GROUP BY 1, 2, 3, 4
)
SELECT visit_date, utm_source, utm_medium, utm_campaign, visitors_count, leads_count, purchases_count, revenue
FROM funnel
