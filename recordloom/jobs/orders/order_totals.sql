WITH summed AS (
    SELECT h.order_id, h.customer_id, h.currency, count(l.line_id) AS line_count,
           coalesce(sum(l.unit_amount::DECIMAL(28, 2) * l.quantity), 0) AS total,
           CASE WHEN bool_or(l.unit_currency <> h.currency) THEN 'mixed_currency'
                WHEN bool_or(l.quantity < 1 OR l.unit_amount < 0) THEN 'bad_line' END AS reject_reason
    FROM order_headers h LEFT JOIN order_lines l USING (order_id)
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN reject_reason IS NULL THEN total END::DECIMAL(38, 2) AS total) FROM summed
