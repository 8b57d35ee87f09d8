WITH attributed AS ({attribution_inclusive}),
last_visit AS (
    SELECT visitor_id, visit_date FROM attributed
),
distinct_leads AS (
    SELECT DISTINCT lead_id, visitor_id, created_at FROM leads
)
SELECT d.lead_id, d.visitor_id, d.created_at,
       CASE
           WHEN v.visitor_id IS NULL THEN 'no_paid_visit'
           WHEN d.created_at IS NULL OR v.visit_date IS NULL OR d.created_at < v.visit_date THEN 'before_last_visit'
           ELSE 'other_lead_chosen'
       END AS reason
FROM distinct_leads AS d
LEFT JOIN last_visit AS v ON d.visitor_id = v.visitor_id
LEFT JOIN attributed AS a ON d.visitor_id = a.visitor_id
WHERE a.lead_id IS NULL OR a.lead_id <> d.lead_id
