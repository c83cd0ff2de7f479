SELECT delivery_id, customer_id, occurred_at,
       row_number() OVER (PARTITION BY customer_id ORDER BY occurred_at, delivery_id) - 1 AS row_no
FROM order_events
QUALIFY row_no % 2 = 0
