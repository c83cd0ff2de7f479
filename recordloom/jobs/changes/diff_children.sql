SELECT o.graph_id, l.line_id, l.order_id,
       CASE WHEN EXISTS (
           FROM entity_nodes n
           WHERE n.graph_id = o.graph_id AND n.entity_type = 'OrderLine' AND n.entity_key = l.line_id
       ) THEN 'Kept' ELSE 'Deleted' END AS child_state
FROM (SELECT DISTINCT graph_id, order_id FROM entity_nodes WHERE entity_type = 'Order') o
JOIN order_lines l USING (order_id)
