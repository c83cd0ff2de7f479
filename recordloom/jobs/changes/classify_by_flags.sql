SELECT graph_id, node_no, entity_type,
       CASE WHEN is_new THEN 'Added' WHEN is_deleted THEN 'Deleted' WHEN is_changed THEN 'Modified'
            ELSE 'Unchanged' END AS entity_state
FROM entity_nodes
