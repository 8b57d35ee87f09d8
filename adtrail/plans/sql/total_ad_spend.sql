WITH ads AS (
    SELECT * FROM vk_ads
    UNION ALL
    SELECT * FROM ya_ads
)
SELECT CAST(sum(daily_spent) AS BIGINT) AS consumption FROM ads
