SELECT customer_id, count(*) AS deliveries, coalesce(sum(quantity_delta), 0)::BIGINT AS net_units
FROM order_events
GROUP BY customer_id
