SELECT 'vk' AS platform, campaign_date, campaign_name, utm_source, utm_medium, utm_campaign, utm_content, daily_spent
FROM vk_ads
UNION ALL
SELECT 'ya' AS platform, campaign_date, campaign_name, utm_source, utm_medium, utm_campaign, utm_content, daily_spent
FROM ya_ads
