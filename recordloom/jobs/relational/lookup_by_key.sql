SELECT DISTINCT c.command_id, c.order_id, h.* EXCLUDE (order_id), h.order_id IS NOT NULL AS found
FROM order_commands c LEFT JOIN order_headers h ON h.order_id = c.order_id
