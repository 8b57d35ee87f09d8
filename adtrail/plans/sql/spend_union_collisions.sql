WITH per_platform AS (
    SELECT 'vk' AS platform, CAST(campaign_date AS VARCHAR) AS campaign_date, utm_source, utm_medium, utm_campaign,
           CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM vk_ads GROUP BY 2, 3, 4, 5
    UNION ALL
    SELECT 'ya' AS platform, CAST(campaign_date AS VARCHAR) AS campaign_date, utm_source, utm_medium, utm_campaign,
           CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM ya_ads GROUP BY 2, 3, 4, 5
)
SELECT v.campaign_date, v.utm_source, v.utm_medium, v.utm_campaign, v.total_cost AS vk_total,
       y.total_cost AS ya_total, v.total_cost = y.total_cost AS collapsed
FROM per_platform AS v
JOIN per_platform AS y
    ON v.campaign_date = y.campaign_date
   AND v.utm_source IS NOT DISTINCT FROM y.utm_source
   AND v.utm_medium IS NOT DISTINCT FROM y.utm_medium
   AND v.utm_campaign IS NOT DISTINCT FROM y.utm_campaign
WHERE v.platform = 'vk' AND y.platform = 'ya'
