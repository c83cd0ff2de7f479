WITH placed AS (
    SELECT date_trunc('hour', occurred_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS interval_start, event_type,
           received_at >= interval_start + INTERVAL 2 HOUR AS is_late
    FROM order_events
)
SELECT interval_start, event_type,
       count(*) FILTER (NOT is_late) AS on_time_count, count(*) FILTER (is_late) AS late_count
FROM placed
GROUP BY ALL
