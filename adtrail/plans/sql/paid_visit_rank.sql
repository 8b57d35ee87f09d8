SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium,
       campaign AS utm_campaign, content AS utm_content,
       CAST(row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date DESC NULLS FIRST,
           source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST, content ASC NULLS LAST) AS INTEGER) AS rn
FROM sessions WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
