SELECT graph_id, node_no, entity_type,
       CASE WHEN entity_type = 'Category' THEN 'Unchanged' WHEN is_deleted THEN 'Deleted'
            WHEN entity_key <> 0 THEN 'Modified' ELSE 'Added' END AS entity_state
FROM entity_nodes
