WITH RECURSIVE edges AS (
    SELECT graph_id, node_no, unnest(links).node_no AS target FROM entity_nodes WHERE entity_type <> 'Category'
), reached(graph_id, node_no, depth) USING KEY (graph_id, node_no) AS (
    SELECT graph_id, node_no, 0 FROM entity_nodes WHERE is_root
    UNION ALL
    SELECT DISTINCT e.graph_id, e.target, r.depth + 1
    FROM reached r JOIN edges e USING (graph_id, node_no)
    ANTI JOIN recurring.reached seen ON seen.graph_id = e.graph_id AND seen.node_no = e.target
)
SELECT graph_id, node_no, entity_type, entity_key, depth FROM entity_nodes JOIN reached USING (graph_id, node_no)
