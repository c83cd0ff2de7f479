WITH firsts AS (
    SELECT * FROM order_events WHERE delivery_id IN (SELECT min(delivery_id) FROM order_events GROUP BY event_id)
)
SELECT customer_id, coalesce(total.currency, '<missing>') AS currency,
       count(DISTINCT order_id) FILTER (event_type = 'OrderSubmitted') AS submitted_orders,
       coalesce(sum(total.amount) FILTER (event_type = 'OrderSubmitted'), 0)::DECIMAL(38, 2) AS billed,
       coalesce(sum(total.amount) FILTER (event_type = 'PaymentAuthorized'), 0)::DECIMAL(38, 2) AS authorized,
       max(occurred_at) AS last_event_at
FROM firsts
WHERE event_type IN ('OrderSubmitted', 'PaymentAuthorized')
GROUP BY ALL
