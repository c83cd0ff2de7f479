WITH judged AS (
    SELECT DISTINCT c.command_id, c.order_id, c.line_id, c.quantity, l.quantity AS stored,
           CASE WHEN h.order_id IS NULL THEN 'unknown_order'
                WHEN h.order_status <> 'Draft' THEN 'not_draft'
                WHEN l.line_id IS NULL THEN 'unknown_line'
                WHEN c.quantity IS NULL OR c.quantity < 1 THEN 'bad_quantity' END AS reject_reason
    FROM order_commands c
    LEFT JOIN order_headers h ON h.order_id = c.order_id
    LEFT JOIN order_lines l ON l.line_id = c.line_id AND l.order_id = c.order_id
    WHERE c.kind = 'ChangeQuantity'
)
SELECT command_id, order_id, line_id, reject_reason,
       coalesce(lag(quantity) OVER changes, stored) AS old_quantity, quantity AS new_quantity,
       lead(command_id) OVER changes IS NULL AS is_final
FROM judged WHERE reject_reason IS NULL
WINDOW changes AS (PARTITION BY line_id ORDER BY command_id)
UNION ALL
SELECT command_id, order_id, line_id, reject_reason, NULL, NULL, false FROM judged WHERE reject_reason IS NOT NULL
