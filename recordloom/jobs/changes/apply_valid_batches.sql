WITH applying AS (
    SELECT n.*
    FROM entity_nodes n LEFT JOIN order_lines l ON l.line_id = n.entity_key
    WHERE n.entity_type = 'OrderLine' AND NOT n.is_new AND (n.is_deleted OR n.is_changed)
    QUALIFY bool_and(
        (n.is_committed AND l.line_id IS NOT NULL AND (n.is_deleted OR n.quantity BETWEEN 1 AND 100)) IS TRUE
    ) OVER (PARTITION BY n.graph_id)
), winners AS (
    SELECT * FROM applying
    QUALIFY row_number() OVER (PARTITION BY entity_key ORDER BY graph_id DESC, node_no DESC) = 1
)
SELECT l.line_id, l.order_id, coalesce(w.quantity, l.quantity) AS quantity, w.graph_id AS applied_graph_id
FROM order_lines l LEFT JOIN winners w ON w.entity_key = l.line_id
WHERE w.is_deleted IS NOT TRUE
