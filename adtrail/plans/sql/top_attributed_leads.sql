WITH attributed AS ({last_paid_click}),
ordered AS (
    SELECT *, row_number() OVER (ORDER BY amount DESC NULLS LAST, visit_date ASC NULLS LAST,
        utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST,
        visitor_id ASC NULLS LAST) AS position
    FROM attributed
)
SELECT CAST(position AS INTEGER) AS position, visitor_id, visit_date, utm_source, utm_medium, utm_campaign, lead_id, amount
FROM ordered WHERE position <= 10
