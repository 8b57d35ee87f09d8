WITH kept AS ({attribution_non_stale}), visits AS ({newest_paid_visits})
SELECT visitor_id, visit.visit_date AS last_visit, count(*) AS leads, max(lead.created_at) AS last_lead_at
FROM visits JOIN leads AS lead USING (visitor_id)
WHERE visitor_id NOT IN (SELECT visitor_id FROM kept WHERE visitor_id IS NOT NULL)
GROUP BY ALL
