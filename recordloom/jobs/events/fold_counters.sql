WITH firsts AS (
    SELECT * FROM order_events WHERE delivery_id IN (SELECT min(delivery_id) FROM order_events GROUP BY event_id)
)
SELECT customer_id,
       coalesce(sum(quantity_delta) FILTER (quantity_delta > 0), 0)::BIGINT AS increments,
       coalesce(-sum(quantity_delta) FILTER (quantity_delta < 0), 0)::BIGINT AS decrements,
       increments - decrements AS net_units,
       net_units NOT BETWEEN -2147483648 AND 2147483647 AS overflows_int,
       bit_or(flags) AS any_flags, bit_and(flags) AS all_flags
FROM firsts
GROUP BY customer_id
