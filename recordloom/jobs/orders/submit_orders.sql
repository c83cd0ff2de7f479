WITH summed AS (
    SELECT h.*, count(l.line_id) AS line_count, bool_or(l.unit_currency <> h.currency) AS is_mixed,
           sum(l.unit_amount::DECIMAL(28, 2) * l.quantity) AS total
    FROM order_headers h LEFT JOIN order_lines l USING (order_id)
    GROUP BY ALL
), alone AS (
    SELECT DISTINCT c.command_id, c.order_id, c.issued_at, s.customer_id, s.currency, s.total,
           CASE WHEN s.order_id IS NULL THEN 'unknown_order'
                WHEN s.order_status <> 'Draft' THEN 'not_draft'
                WHEN s.line_count = 0 THEN 'no_lines'
                WHEN c.issued_at < s.created_at THEN 'before_creation'
                WHEN s.is_mixed THEN 'mixed_currency' END AS fault
    FROM order_commands c LEFT JOIN summed s ON s.order_id = c.order_id
    WHERE c.kind = 'Submit'
), judged AS (
    SELECT *, CASE WHEN bool_or(fault IS NULL) OVER earlier THEN 'not_draft' ELSE fault END AS reject_reason
    FROM alone
    WINDOW earlier AS (PARTITION BY order_id ORDER BY command_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT command_id, order_id, reject_reason, sha256(concat_ws(':', 'OrderSubmitted', order_id, command_id)) AS event_id,
       issued_at AS occurred_at, customer_id, currency, total::DECIMAL(38, 2) AS total
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT command_id, order_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
