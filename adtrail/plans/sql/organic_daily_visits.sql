SELECT CAST(visit_date AS DATE) AS visit_date, count(*) AS count_organic,
       count(DISTINCT visitor_id) AS visitors
FROM sessions WHERE medium = 'organic' GROUP BY 1
