WITH submitted AS (
    FROM entity_nodes WHERE entity_type = 'OrderLine' AND is_committed
), winners AS (
    SELECT * FROM submitted WHERE entity_key <> 0
    QUALIFY row_number() OVER (PARTITION BY entity_key ORDER BY graph_id DESC, node_no DESC) = 1
)
SELECT l.*, w.graph_id IS NOT NULL AS is_deleted
FROM order_lines l LEFT JOIN winners w ON w.entity_key = l.line_id
WHERE w.is_deleted IS NOT FALSE
UNION ALL
SELECT entity_key, order_id, product_id, quantity, unit_amount, unit_currency, false
FROM winners WHERE NOT is_deleted AND entity_key IN (SELECT line_id FROM order_lines)
UNION ALL
SELECT (SELECT coalesce(max(line_id), 0) FROM order_lines) + row_number() OVER (ORDER BY graph_id, node_no),
       order_id, product_id, quantity, unit_amount, unit_currency, false
FROM submitted WHERE NOT is_deleted AND coalesce(entity_key, 0) = 0
