SELECT lead_id, visitor_id, created_at, amount, closing_reason, status_id FROM leads
