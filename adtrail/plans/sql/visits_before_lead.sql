WITH attributed AS ({attribution_inclusive})
SELECT a.visitor_id, a.lead_id,
       count(s.visit_date) AS visits,
       count(*) FILTER (WHERE s.medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')) AS paid_visits,
       count(DISTINCT s.source) AS channels
FROM attributed AS a
JOIN sessions AS s ON s.visitor_id = a.visitor_id AND s.visit_date <= a.created_at
WHERE a.lead_id IS NOT NULL
GROUP BY a.visitor_id, a.lead_id
