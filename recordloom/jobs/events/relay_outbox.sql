WITH firsts AS (
    SELECT * FROM order_events WHERE delivery_id IN (SELECT min(delivery_id) FROM order_events GROUP BY event_id)
)
SELECT event_id, event_type || '.v1' AS event_name, order_id, customer_id,
       total.amount AS amount, total.currency AS currency,
       strftime(occurred_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '0+00:00' AS occurred_utc
FROM firsts
WHERE published_at IS NULL AND event_type IN ('OrderSubmitted', 'InventoryReserved', 'InventoryReservationFailed')
