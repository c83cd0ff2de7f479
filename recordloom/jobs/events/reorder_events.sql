WITH firsts AS (
    SELECT *, received_at > occurred_at + INTERVAL 1 HOUR AS too_late
    FROM order_events WHERE delivery_id IN (SELECT min(delivery_id) FROM order_events GROUP BY event_id)
)
SELECT event_id, order_id, occurred_at,
       CASE WHEN NOT too_late
            THEN row_number() OVER (PARTITION BY order_id, too_late ORDER BY occurred_at, delivery_id) END AS event_no,
       too_late,
       occurred_at < max(occurred_at) OVER (PARTITION BY order_id ORDER BY delivery_id) AS overtaken
FROM firsts
