SELECT order_id, customer_id, currency, order_status, created_at, submitted_at, row_version FROM order_headers
