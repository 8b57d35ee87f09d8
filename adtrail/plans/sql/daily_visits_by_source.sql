SELECT CAST(visit_date AS DATE) AS visit_date, source,
       count(visitor_id) AS visits, count(DISTINCT visitor_id) AS visitors,
       count(visitor_id) FILTER (WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')) AS paid_visits
FROM sessions GROUP BY 1, 2
