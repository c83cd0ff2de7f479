WITH firsts AS (
    SELECT * FROM order_events WHERE delivery_id IN (SELECT min(delivery_id) FROM order_events GROUP BY event_id)
), starts AS (
    SELECT order_id, min(occurred_at) AS started_at, started_at + INTERVAL 24 HOUR AS deadline
    FROM firsts WHERE event_type = 'OrderSubmitted' GROUP BY order_id
), sagas AS (
    SELECT s.*, r.event_type, r.occurred_at,
           deadline <= (SELECT max(received_at) FROM order_events) AS is_overdue
    FROM starts s LEFT JOIN firsts r
      ON r.order_id = s.order_id AND r.event_type IN ('InventoryReserved', 'InventoryReservationFailed')
     AND r.occurred_at >= s.started_at AND r.occurred_at < s.deadline
    QUALIFY row_number() OVER (PARTITION BY s.order_id ORDER BY r.occurred_at, r.delivery_id) = 1
)
SELECT order_id, started_at,
       CASE WHEN event_type = 'InventoryReserved' THEN 'completed'
            WHEN event_type IS NOT NULL THEN 'compensate'
            WHEN is_overdue THEN 'timed_out' ELSE 'pending' END AS saga_state,
       CASE WHEN saga_state = 'timed_out' THEN deadline ELSE occurred_at END AS decided_at
FROM sagas
