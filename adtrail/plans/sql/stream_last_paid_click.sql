WITH attributed AS ({last_paid_click})
SELECT visitor_id, visit_date, utm_source, utm_medium, utm_campaign, lead_id, created_at, amount, closing_reason, status_id FROM attributed
