WITH compared AS (
    SELECT n.graph_id, n.node_no, unnest(['product_id', 'quantity', 'unit_amount', 'unit_currency']) AS column_name,
           l.line_id,
           unnest([l.product_id::VARCHAR, l.quantity::VARCHAR, l.unit_amount::VARCHAR, l.unit_currency]) AS old_value,
           unnest([n.product_id::VARCHAR, n.quantity::VARCHAR, n.unit_amount::VARCHAR, n.unit_currency]) AS new_value
    FROM entity_nodes n JOIN order_lines l ON l.line_id = n.entity_key
    WHERE n.entity_type = 'OrderLine' AND NOT n.is_new AND NOT n.is_deleted
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
