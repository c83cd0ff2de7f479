WITH RECURSIVE edges AS (
    SELECT graph_id, node_no, unnest(links).node_no AS target FROM entity_nodes WHERE entity_type <> 'Category'
), reached(graph_id, node_no, is_reached) AS (
    SELECT graph_id, node_no, true FROM entity_nodes WHERE is_root
    UNION
    SELECT graph_id, target, true FROM reached JOIN edges USING (graph_id, node_no)
)
SELECT entity_type,
       CASE WHEN is_reached IS NULL THEN 'Detached' WHEN entity_type = 'Category' THEN 'Unchanged'
            WHEN is_new THEN 'Added' WHEN is_deleted THEN 'Deleted' WHEN is_changed THEN 'Modified'
            ELSE 'Unchanged' END AS entity_state,
       count(*) AS node_count, count(DISTINCT graph_id) AS graph_count
FROM entity_nodes LEFT JOIN reached USING (graph_id, node_no)
GROUP BY ALL
