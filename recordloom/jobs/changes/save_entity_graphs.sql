WITH RECURSIVE edges AS (
    SELECT graph_id, node_no, unnest(links).node_no AS target FROM entity_nodes WHERE entity_type <> 'Category'
), reached(graph_id, node_no) AS (
    SELECT graph_id, node_no FROM entity_nodes WHERE is_root
    UNION
    SELECT graph_id, target FROM reached JOIN edges USING (graph_id, node_no)
), changes AS (
    SELECT n.*
    FROM entity_nodes n JOIN reached USING (graph_id, node_no)
    LEFT JOIN order_lines l ON l.line_id = n.entity_key
    JOIN order_headers h ON h.order_id = if(n.is_new, n.order_id, l.order_id) AND h.customer_id = n.caller_id
    WHERE n.entity_type = 'OrderLine' AND n.is_committed AND (n.is_new OR n.is_deleted OR n.is_changed)
      AND (n.is_deleted AND NOT n.is_new
           OR n.product_id IS NOT NULL AND n.quantity IS NOT NULL
              AND n.unit_amount IS NOT NULL AND n.unit_currency IS NOT NULL)
), winners AS (
    SELECT * FROM changes WHERE NOT is_new
    QUALIFY row_number() OVER (PARTITION BY entity_key ORDER BY graph_id DESC, node_no DESC) = 1
)
SELECT l.line_id, l.line_id AS stored_line_id, l.order_id,
       coalesce(w.product_id, l.product_id) AS product_id, coalesce(w.quantity, l.quantity) AS quantity,
       coalesce(w.unit_amount, l.unit_amount) AS unit_amount,
       coalesce(w.unit_currency, l.unit_currency) AS unit_currency,
       if(w.graph_id IS NULL, 'Unchanged', 'Modified') AS entity_state
FROM order_lines l LEFT JOIN winners w ON w.entity_key = l.line_id
WHERE w.is_deleted IS NOT TRUE
UNION ALL
SELECT (SELECT coalesce(max(line_id), 0) FROM order_lines) + row_number() OVER (ORDER BY graph_id, node_no),
       NULL, order_id, product_id, quantity, unit_amount, unit_currency, 'Added'
FROM changes WHERE is_new
