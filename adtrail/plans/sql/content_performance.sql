WITH visits AS ({newest_paid_visits}),
attributed AS ({attribution_inclusive}),
funnel AS (
    SELECT visit.source AS utm_source, visit.medium AS utm_medium, visit.campaign AS utm_campaign, visit.content AS utm_content,
           count(visits.visitor_id) AS visitors_count, count(lead_id) AS leads_count, sum(amount) AS revenue
    FROM visits LEFT JOIN attributed USING (visitor_id) GROUP BY 1, 2, 3, 4
),
ads AS (
    SELECT * FROM vk_ads
    UNION ALL
    SELECT * FROM ya_ads
),
cost AS (
    SELECT utm_source, utm_medium, utm_campaign, utm_content, sum(daily_spent) AS total_cost
    FROM ads GROUP BY 1, 2, 3, 4
)
SELECT coalesce(f.utm_source, c.utm_source) AS utm_source,
       coalesce(f.utm_medium, c.utm_medium) AS utm_medium,
       coalesce(f.utm_campaign, c.utm_campaign) AS utm_campaign,
       coalesce(f.utm_content, c.utm_content) AS utm_content,
       CAST(coalesce(f.visitors_count, 0) AS BIGINT) AS visitors_count,
       CAST(coalesce(f.leads_count, 0) AS BIGINT) AS leads_count,
       CAST(coalesce(f.revenue, 0) AS BIGINT) AS revenue,
       CAST(coalesce(c.total_cost, 0) AS BIGINT) AS total_cost
FROM funnel AS f
FULL OUTER JOIN cost AS c
    ON f.utm_source IS NOT DISTINCT FROM c.utm_source
   AND f.utm_medium IS NOT DISTINCT FROM c.utm_medium
   AND f.utm_campaign IS NOT DISTINCT FROM c.utm_campaign
   AND f.utm_content IS NOT DISTINCT FROM c.utm_content
