SELECT visitor_id,
       first(visit ORDER BY visit.visit_date DESC NULLS FIRST, visit.source NULLS LAST, visit.medium NULLS LAST,
                            visit.campaign NULLS LAST, visit.content NULLS LAST) AS visit
FROM sessions AS visit
WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
GROUP BY visitor_id
