WITH firsts AS (
    SELECT *,
           CASE event_type WHEN 'OrderCreated' THEN 'Draft' WHEN 'OrderSubmitted' THEN 'Submitted'
                           WHEN 'OrderCancelled' THEN 'Cancelled' END AS status
    FROM order_events WHERE delivery_id IN (SELECT min(delivery_id) FROM order_events GROUP BY event_id)
)
SELECT order_id,
       last(status ORDER BY occurred_at, delivery_id) FILTER (status IS NOT NULL) AS order_status,
       coalesce(sum(quantity_delta), 0)::BIGINT AS units,
       last(total.amount ORDER BY occurred_at, delivery_id) FILTER (status = 'Submitted') AS billed,
       count(*) AS event_count,
       last(event_id ORDER BY occurred_at, delivery_id) AS last_event_id
FROM firsts
WHERE occurred_at <= TIMESTAMPTZ '2025-03-24 00:00:00+00'
GROUP BY order_id
