WITH counts AS (
    SELECT visitor_id, count(*) AS visits, count(*) FILTER (WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')) AS paid_visits
    FROM sessions WHERE visitor_id IS NOT NULL GROUP BY visitor_id
),
ordered AS (
    SELECT *, row_number() OVER (ORDER BY visits DESC, visitor_id ASC) AS position FROM counts
)
SELECT CAST(position AS INTEGER) AS position, visitor_id, visits, paid_visits,
       CAST(visits AS DOUBLE) / (SELECT count(*) FROM sessions) AS share
FROM ordered WHERE position <= 20
