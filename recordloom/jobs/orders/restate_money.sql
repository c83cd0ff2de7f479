WITH trimmed AS (
    SELECT order_id, quantity, (unit_amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
           regexp_replace(unit_currency, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS code
    FROM order_lines
), restated AS (
    SELECT *, upper(code) AS currency,
           CASE currency WHEN 'JPY' THEN 0 WHEN 'KWD' THEN 3 ELSE 2 END AS decimal_places,
           CASE currency WHEN 'JPY' THEN (cents + 49 + cents // 100 % 2) // 100
                         WHEN 'KWD' THEN cents * 10 ELSE cents END AS minor
    FROM trimmed
    WHERE cents >= 0 AND regexp_full_match(code, '[A-Za-z]{3}') AND quantity >= 1
)
SELECT order_id, currency, decimal_places, count(*) AS line_count, sum(minor * quantity)::DECIMAL(38, 0) AS total_minor,
       sum(if(currency = 'JPY', minor * 100 - cents, 0) * quantity)::DECIMAL(30, 0) * 0.01 AS rounding_difference
FROM restated
GROUP BY order_id, currency, decimal_places
