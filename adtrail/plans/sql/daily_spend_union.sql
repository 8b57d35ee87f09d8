WITH spend AS (
    SELECT CAST(campaign_date AS VARCHAR) AS campaign_date, utm_source, utm_medium, utm_campaign,
           CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM vk_ads GROUP BY 1, 2, 3, 4
    UNION
    SELECT CAST(campaign_date AS VARCHAR) AS campaign_date, utm_source, utm_medium, utm_campaign,
           CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM ya_ads GROUP BY 1, 2, 3, 4
)
SELECT * FROM spend
