SELECT event_id, delivery_id, event_type, order_id, customer_id, occurred_at, payload
FROM order_events
WHERE delivery_id IN (SELECT min(delivery_id) FROM order_events GROUP BY event_id)
