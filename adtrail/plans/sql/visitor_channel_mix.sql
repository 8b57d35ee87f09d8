SELECT visitor_id, count(*) AS visits,
       count(*) FILTER (WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')) AS paid,
       count(*) FILTER (WHERE medium = 'organic') AS organic,
       count(*) - count(*) FILTER (WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')) - count(*) FILTER (WHERE medium = 'organic') AS other,
       min(visit_date) AS first_visit, max(visit_date) AS last_visit
FROM sessions WHERE visitor_id IS NOT NULL GROUP BY visitor_id
