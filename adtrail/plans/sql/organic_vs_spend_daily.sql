WITH ads AS (
    SELECT * FROM vk_ads
    UNION ALL
    SELECT * FROM ya_ads
),
organic AS (
    SELECT CAST(visit_date AS DATE) AS visit_date, count(*) AS count_organic
    FROM sessions WHERE medium = 'organic' AND visit_date IS NOT NULL GROUP BY 1
),
cost AS (
    SELECT campaign_date AS visit_date, CAST(sum(daily_spent) AS BIGINT) AS total_cost FROM ads GROUP BY 1
)
SELECT o.visit_date, c.total_cost, o.count_organic
FROM organic AS o JOIN cost AS c ON o.visit_date = c.visit_date
