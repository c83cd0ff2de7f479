SELECT * FROM order_headers ORDER BY created_at DESC, order_id LIMIT 20
