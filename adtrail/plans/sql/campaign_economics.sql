WITH kept AS ({attribution_non_stale}),
ads AS (
    SELECT * FROM vk_ads
    UNION ALL
    SELECT * FROM ya_ads
),
funnel AS (
    SELECT utm_source, utm_medium, utm_campaign,
           count(visitor_id) AS visitors_count, count(lead_id) AS leads_count,
           count(*) FILTER (WHERE closing_reason = 'Успешная продажа' OR status_id = 142) AS purchases_count,
           sum(amount) AS revenue
    FROM kept GROUP BY 1, 2, 3
),
cost AS (
    SELECT utm_source, utm_medium, utm_campaign, sum(daily_spent) AS total_cost FROM ads GROUP BY 1, 2, 3
),
totals AS (
    SELECT coalesce(f.utm_source, c.utm_source) AS utm_source,
           coalesce(f.utm_medium, c.utm_medium) AS utm_medium,
           coalesce(f.utm_campaign, c.utm_campaign) AS utm_campaign,
           CAST(coalesce(f.visitors_count, 0) AS BIGINT) AS visitors_count,
           CAST(coalesce(c.total_cost, 0) AS BIGINT) AS total_cost,
           CAST(coalesce(f.leads_count, 0) AS BIGINT) AS leads_count,
           CAST(coalesce(f.purchases_count, 0) AS BIGINT) AS purchases_count,
           CAST(coalesce(f.revenue, 0) AS BIGINT) AS revenue
    FROM funnel AS f
    FULL OUTER JOIN cost AS c
        ON f.utm_source IS NOT DISTINCT FROM c.utm_source
       AND f.utm_medium IS NOT DISTINCT FROM c.utm_medium
       AND f.utm_campaign IS NOT DISTINCT FROM c.utm_campaign
),
economics AS (
    SELECT *,
           CASE WHEN visitors_count <> 0 THEN CAST(total_cost AS DOUBLE) / visitors_count END AS cpu,
           CASE WHEN leads_count <> 0 THEN CAST(total_cost AS DOUBLE) / leads_count END AS cpl,
           CASE WHEN purchases_count <> 0 THEN CAST(total_cost AS DOUBLE) / purchases_count END AS cppu,
           CASE WHEN total_cost <> 0 THEN CAST((revenue - total_cost) * 100 AS DOUBLE) / total_cost END AS roi
    FROM totals
)
SELECT * FROM economics
