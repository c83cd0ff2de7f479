SELECT graph_id, node_no,
       CASE WHEN is_new THEN 'Added' WHEN is_deleted THEN 'Deleted' WHEN is_changed THEN 'Modified'
            ELSE 'Unchanged' END AS by_flags,
       'Added' AS by_add,
       CASE WHEN entity_key <> 0 THEN 'Unchanged' ELSE 'Added' END AS by_attach,
       CASE WHEN entity_key <> 0 THEN 'Modified' ELSE 'Added' END AS by_update,
       CASE WHEN entity_type = 'Category' THEN 'Unchanged' WHEN is_deleted THEN 'Deleted' ELSE by_update END AS by_key
FROM entity_nodes
