SELECT graph_id, node_no, entity_type, entity_key, is_deleted, quantity, unit_amount,
       count(*) OVER (PARTITION BY entity_type, entity_key) AS instances
FROM entity_nodes WHERE entity_key <> 0
QUALIFY row_number() OVER (PARTITION BY entity_type, entity_key ORDER BY graph_id DESC, node_no DESC) = 1
UNION ALL
SELECT graph_id, node_no, entity_type, entity_key, is_deleted, quantity, unit_amount, 1
FROM entity_nodes WHERE entity_key IS NULL OR entity_key = 0
