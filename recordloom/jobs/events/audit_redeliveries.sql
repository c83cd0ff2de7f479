WITH firsts AS (
    SELECT * FROM order_events WHERE delivery_id IN (SELECT min(delivery_id) FROM order_events GROUP BY event_id)
)
SELECT d.delivery_id, d.event_id, f.delivery_id AS first_delivery_id,
       epoch_us(d.received_at) - epoch_us(f.received_at) AS delay_us,
       [field FOR field IN [
           CASE WHEN d.event_type IS DISTINCT FROM f.event_type THEN 'event_type' END,
           CASE WHEN d.order_id IS DISTINCT FROM f.order_id THEN 'order_id' END,
           CASE WHEN d.customer_id IS DISTINCT FROM f.customer_id THEN 'customer_id' END,
           CASE WHEN d.occurred_at IS DISTINCT FROM f.occurred_at THEN 'occurred_at' END,
           CASE WHEN d.quantity_delta IS DISTINCT FROM f.quantity_delta THEN 'quantity_delta' END,
           CASE WHEN d.total IS DISTINCT FROM f.total THEN 'total' END,
           CASE WHEN d.flags IS DISTINCT FROM f.flags THEN 'flags' END,
           CASE WHEN d.schema_version IS DISTINCT FROM f.schema_version THEN 'schema_version' END,
           CASE WHEN d.payload IS DISTINCT FROM f.payload THEN 'payload' END
       ] IF field IS NOT NULL] AS changed_fields
FROM order_events d JOIN firsts f ON d.event_id = f.event_id AND d.delivery_id > f.delivery_id
