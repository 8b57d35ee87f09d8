SELECT lead_id, visitor_id,
       closing_reason = 'Успешно реализовано' OR status_id = 142 AS won_realised,
       closing_reason = 'Успешная продажа' OR status_id = 142 AS won_sale,
       CASE WHEN amount > 0 THEN 1 ELSE 0 END AS has_payment
FROM leads
