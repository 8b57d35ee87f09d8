WITH visits AS ({newest_paid_visits}),
answers AS (
    SELECT visitor_id, first(lead ORDER BY lead.created_at NULLS LAST, lead.lead_id NULLS LAST, lead.amount NULLS FIRST, lead.closing_reason NULLS FIRST, lead.status_id NULLS FIRST) AS lead
    FROM leads AS lead JOIN visits USING (visitor_id)
    WHERE lead.created_at >= visit.visit_date
    GROUP BY visitor_id
)
SELECT visitor_id, visit.visit_date, visit.source AS utm_source, visit.medium AS utm_medium, visit.campaign AS utm_campaign,
       lead.lead_id, lead.created_at, lead.amount, lead.closing_reason, lead.status_id
FROM visits LEFT JOIN answers USING (visitor_id)
