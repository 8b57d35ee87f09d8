WITH per_platform AS (
    SELECT 'vk' AS platform, CAST(campaign_date AS VARCHAR) AS campaign_date, utm_source, utm_medium, utm_campaign,
           CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM vk_ads GROUP BY 2, 3, 4, 5
    UNION ALL
    SELECT 'ya' AS platform, CAST(campaign_date AS VARCHAR) AS campaign_date, utm_source, utm_medium, utm_campaign,
           CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM ya_ads GROUP BY 2, 3, 4, 5
)
SELECT * FROM per_platform
