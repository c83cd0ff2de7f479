WITH prefixes AS (
    SELECT ('0x' || sha256(event_id)[:16])::UBIGINT AS prefix FROM (SELECT DISTINCT event_id FROM order_events)
), holders AS (
    SELECT key_bits, count(*) AS contents
    FROM (SELECT prefix, unnest([12, 16, 20, 24, 32, 48, 64]) AS key_bits FROM prefixes)
    GROUP BY key_bits, prefix >> (64 - key_bits)
)
SELECT key_bits, coalesce(sum(contents), 0)::BIGINT AS content_count, count(contents) AS used_keys,
       count(*) FILTER (contents > 1) AS shared_keys,
       coalesce(sum(contents * (contents - 1) // 2), 0)::BIGINT AS colliding_pairs,
       content_count * (content_count - 1) / 2 / pow(2, key_bits) AS expected_pairs
FROM (SELECT unnest([12, 16, 20, 24, 32, 48, 64]) AS key_bits) LEFT JOIN holders USING (key_bits)
GROUP BY key_bits
