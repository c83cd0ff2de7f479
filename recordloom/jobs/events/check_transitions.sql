WITH RECURSIVE firsts AS (
    SELECT * FROM order_events WHERE delivery_id IN (SELECT min(delivery_id) FROM order_events GROUP BY event_id)
), moves(state, event_type, target) AS (
    VALUES ('Pending', 'OrderSubmitted', 'Running'), ('Pending', 'OrderCancelled', 'Failed'),
           ('Running', 'InventoryReserved', 'Completed'), ('Running', 'InventoryReservationFailed', 'Failed'),
           ('Running', 'OrderCancelled', 'Failed')
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY occurred_at, delivery_id) AS step
    FROM firsts WHERE event_type IN (SELECT event_type FROM moves)
), walk(order_id, step, event_id, accepted, state_before, state_after) AS (
    SELECT DISTINCT order_id, 0::BIGINT, NULL::VARCHAR, false, 'Pending', 'Pending' FROM numbered
    UNION ALL
    SELECT n.order_id, n.step, n.event_id, m.target IS NOT NULL, w.state_after, coalesce(m.target, w.state_after)
    FROM walk w JOIN numbered n ON n.order_id = w.order_id AND n.step = w.step + 1
    LEFT JOIN moves m ON m.state = w.state_after AND m.event_type = n.event_type
)
SELECT event_id, order_id, accepted, state_before, state_after, state_after IN ('Completed', 'Failed') AS is_terminal
FROM walk WHERE step > 0
