WITH ads AS (
    SELECT * FROM vk_ads
    UNION ALL
    SELECT * FROM ya_ads
)
SELECT s.visitor_id, s.visit_date, s.source AS utm_source, s.medium AS utm_medium, s.campaign AS utm_campaign,
       s.content AS utm_content, CAST(sum(a.daily_spent) AS BIGINT) AS ad_spend, count(*) AS ad_rows
FROM (SELECT *, row_number() OVER () AS row_key FROM sessions) AS s
JOIN ads AS a
    ON s.source = a.utm_source AND s.medium = a.utm_medium
   AND s.campaign = a.utm_campaign AND s.content = a.utm_content
GROUP BY s.row_key, s.visitor_id, s.visit_date, s.source, s.medium, s.campaign, s.content
