WITH attributed AS ({attribution_inclusive}),
first_touch AS ({first_paid_click}),
last_c AS (
    SELECT utm_source, utm_medium, utm_campaign, count(visitor_id) AS v, count(lead_id) AS l,
           sum(coalesce(amount, 0)) AS r
    FROM attributed GROUP BY 1, 2, 3
),
first_c AS (
    SELECT utm_source, utm_medium, utm_campaign, count(visitor_id) AS v, count(lead_id) AS l,
           sum(coalesce(amount, 0)) AS r
    FROM first_touch GROUP BY 1, 2, 3
)
SELECT coalesce(a.utm_source, b.utm_source) AS utm_source,
       coalesce(a.utm_medium, b.utm_medium) AS utm_medium,
       coalesce(a.utm_campaign, b.utm_campaign) AS utm_campaign,
       CAST(coalesce(a.v, 0) AS BIGINT) AS last_touch_visitors,
       CAST(coalesce(a.l, 0) AS BIGINT) AS last_touch_leads,
       CAST(coalesce(a.r, 0) AS BIGINT) AS last_touch_revenue,
       CAST(coalesce(b.v, 0) AS BIGINT) AS first_touch_visitors,
       CAST(coalesce(b.l, 0) AS BIGINT) AS first_touch_leads,
       CAST(coalesce(b.r, 0) AS BIGINT) AS first_touch_revenue
FROM last_c AS a
FULL OUTER JOIN first_c AS b
    ON a.utm_source IS NOT DISTINCT FROM b.utm_source
   AND a.utm_medium IS NOT DISTINCT FROM b.utm_medium
   AND a.utm_campaign IS NOT DISTINCT FROM b.utm_campaign
