WITH visits AS ({newest_paid_visits}),
answers AS (
    SELECT visitor_id, first(lead ORDER BY lead.created_at NULLS LAST, lead.lead_id NULLS LAST, lead.amount NULLS FIRST, lead.closing_reason NULLS FIRST, lead.status_id NULLS FIRST) FILTER (WHERE lead.created_at >= visit.visit_date IS NOT FALSE) AS lead,
           count(*) FILTER (WHERE lead.created_at >= visit.visit_date IS NOT FALSE) AS usable
    FROM leads AS lead JOIN visits USING (visitor_id)
    GROUP BY visitor_id
)
SELECT visitor_id, CAST(CAST(visit.visit_date AS DATE) AS TIMESTAMP) AS visit_day,
       visit.source AS utm_source, visit.medium AS utm_medium, visit.campaign AS utm_campaign,
       lead.lead_id, lead.created_at, CAST(coalesce(lead.amount, 0) AS BIGINT) AS amount, lead.closing_reason, lead.status_id
FROM visits LEFT JOIN answers USING (visitor_id)
WHERE usable IS NULL OR usable > 0
