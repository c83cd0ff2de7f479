SELECT line_id, order_id, order_id IN (SELECT order_id FROM order_headers) AS has_order FROM order_lines
