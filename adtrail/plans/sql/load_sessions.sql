SELECT visitor_id, visit_date, landing_page, source, medium, campaign, content FROM sessions
