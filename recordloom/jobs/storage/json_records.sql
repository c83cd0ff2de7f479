SELECT command_id, order_id, kind, issued_at,
       strftime(issued_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f0+00:00') AS issued_text,
       expected_version, customer_id, line_id, product_id, quantity, amount, currency
FROM order_commands
