WITH attributed AS ({attribution_inclusive}),
funnel AS (
    SELECT CAST(CAST(visit_date AS DATE) AS VARCHAR) AS visit_date, utm_source, utm_medium, utm_campaign,
           count(visitor_id) AS visitors_count,
           count(lead_id) AS leads_count,
           count(*) FILTER (WHERE closing_reason = 'Успешно реализовано' OR status_id = 142) AS purchases_count,
           CAST(sum(amount) AS BIGINT) AS revenue
    FROM attributed
    GROUP BY 1, 2, 3, 4
),
ads AS (
    SELECT * FROM vk_ads
    UNION ALL
    SELECT * FROM ya_ads
),
spend_all AS (
    SELECT CAST(campaign_date AS VARCHAR) AS visit_date, utm_source, utm_medium, utm_campaign,
           sum(daily_spent) AS total_cost
    FROM ads GROUP BY 1, 2, 3, 4
),
full_daily AS (
    SELECT coalesce(f.visit_date, c.visit_date) AS visit_date,
           coalesce(f.utm_source, c.utm_source) AS utm_source,
           coalesce(f.utm_medium, c.utm_medium) AS utm_medium,
           coalesce(f.utm_campaign, c.utm_campaign) AS utm_campaign,
           CAST(coalesce(f.visitors_count, 0) AS BIGINT) AS visitors_count,
           CAST(coalesce(c.total_cost, 0) AS BIGINT) AS total_cost,
           CAST(coalesce(f.leads_count, 0) AS BIGINT) AS leads_count,
           CAST(coalesce(f.purchases_count, 0) AS BIGINT) AS purchases_count,
           CAST(coalesce(f.revenue, 0) AS BIGINT) AS revenue
    FROM funnel AS f
    FULL OUTER JOIN spend_all AS c
        ON f.visit_date IS NOT DISTINCT FROM c.visit_date
       AND f.utm_source IS NOT DISTINCT FROM c.utm_source
       AND f.utm_medium IS NOT DISTINCT FROM c.utm_medium
       AND f.utm_campaign IS NOT DISTINCT FROM c.utm_campaign
)
SELECT visit_date, utm_source, utm_medium, utm_campaign, visitors_count, total_cost, leads_count, purchases_count, revenue
FROM full_daily
