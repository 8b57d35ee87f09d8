SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium,
       campaign AS utm_campaign, content AS utm_content
FROM sessions WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
