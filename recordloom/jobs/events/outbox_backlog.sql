WITH outbox AS (
    SELECT event_type, received_at, published_at, greatest(published_at, received_at) AS sent_at
    FROM order_events
    WHERE delivery_id IN (SELECT min(delivery_id) FROM order_events GROUP BY event_id)
      AND event_type IN ('OrderSubmitted', 'InventoryReserved', 'InventoryReservationFailed')
), entered AS (
    SELECT event_type, date_trunc('hour', received_at AT TIME ZONE 'UTC') AS utc_hour, count(*) AS entries
    FROM outbox
    GROUP BY ALL
), exited AS (
    SELECT event_type, date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS utc_hour, count(*) AS exits,
           max(epoch_us(sent_at) - epoch_us(received_at)) AS longest_wait_us
    FROM outbox
    WHERE published_at IS NOT NULL
    GROUP BY ALL
)
SELECT event_type, utc_hour AT TIME ZONE 'UTC' AS interval_start,
       coalesce(entries, 0) AS recorded, coalesce(exits, 0) AS sent, longest_wait_us,
       CAST(sum(recorded - sent) OVER (PARTITION BY event_type ORDER BY utc_hour) AS BIGINT) AS backlog
FROM entered FULL JOIN exited USING (event_type, utc_hour)
