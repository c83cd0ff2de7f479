WITH firsts AS (
    SELECT * FROM order_events WHERE delivery_id IN (SELECT min(delivery_id) FROM order_events GROUP BY event_id)
), compared AS (
    SELECT order_id, order_status, submitted_at, count(event_id) AS event_count, min(occurred_at) AS first_event_at
    FROM order_headers FULL JOIN (FROM firsts WHERE event_type = 'OrderSubmitted') USING (order_id)
    GROUP BY ALL
)
SELECT order_id,
       CASE WHEN order_status IS NULL THEN 'unknown_order'
            WHEN order_status = 'Submitted' AND event_count = 0 THEN 'lost_event'
            WHEN order_status = 'Draft' AND event_count > 0 THEN 'phantom_event'
            WHEN event_count > 1 THEN 'double_event'
            WHEN order_status = 'Submitted' AND submitted_at IS DISTINCT FROM first_event_at THEN 'time_mismatch'
       END AS finding,
       order_status, event_count, first_event_at
FROM compared
WHERE finding IS NOT NULL
