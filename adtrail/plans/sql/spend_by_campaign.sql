WITH ads AS (
    SELECT * FROM vk_ads
    UNION ALL
    SELECT * FROM ya_ads
)
SELECT utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS total_cost,
       count(DISTINCT campaign_date) AS days, min(campaign_date) AS first_day, max(campaign_date) AS last_day
FROM ads GROUP BY 1, 2, 3
