WITH bounds AS (
    SELECT min(CAST(visit_date AS DATE)) AS first_day, max(CAST(visit_date AS DATE)) AS last_day FROM sessions
)
SELECT 'sessions' AS table_name, 'null_visitor_id' AS check_name, count(*) FILTER (WHERE visitor_id IS NULL) AS rows FROM sessions
UNION ALL SELECT 'sessions', 'null_visit_date', count(*) FILTER (WHERE visit_date IS NULL) FROM sessions
UNION ALL SELECT 'sessions', 'repeated_rows', (SELECT count(*) FROM sessions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions))
UNION ALL SELECT 'sessions', 'medium_variant',
    count(*) FILTER (WHERE medium NOT IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social') AND lower(trim(medium, ' ')) IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')) FROM sessions
UNION ALL SELECT 'leads', 'null_created_at', count(*) FILTER (WHERE created_at IS NULL) FROM leads
UNION ALL SELECT 'leads', 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM leads
UNION ALL SELECT 'leads', 'repeated_rows', (SELECT count(*) FROM leads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM leads))
UNION ALL SELECT 'leads', 'unknown_visitor',
    count(*) FILTER (WHERE visitor_id NOT IN (SELECT visitor_id FROM sessions WHERE visitor_id IS NOT NULL)) FROM leads
UNION ALL SELECT 'vk_ads', 'repeated_rows', (SELECT count(*) FROM vk_ads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vk_ads))
UNION ALL SELECT 'vk_ads', 'null_utm_campaign', count(*) FILTER (WHERE utm_campaign IS NULL) FROM vk_ads
UNION ALL SELECT 'vk_ads', 'outside_visits',
    count(*) FILTER (WHERE campaign_date < (SELECT first_day FROM bounds) OR campaign_date > (SELECT last_day FROM bounds)) FROM vk_ads
UNION ALL SELECT 'ya_ads', 'repeated_rows', (SELECT count(*) FROM ya_ads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ya_ads))
UNION ALL SELECT 'ya_ads', 'null_utm_campaign', count(*) FILTER (WHERE utm_campaign IS NULL) FROM ya_ads
UNION ALL SELECT 'ya_ads', 'outside_visits',
    count(*) FILTER (WHERE campaign_date < (SELECT first_day FROM bounds) OR campaign_date > (SELECT last_day FROM bounds)) FROM ya_ads
