SELECT * FROM (
    SELECT 'order_headers' AS table_name, order_id AS row_id, order_id FROM order_headers
    UNION ALL SELECT 'order_lines', line_id, order_id FROM order_lines
    UNION ALL SELECT 'order_events', delivery_id, order_id FROM order_events
)
WHERE order_id NOT IN (SELECT order_id FROM order_headers WHERE order_status = 'Cancelled')
