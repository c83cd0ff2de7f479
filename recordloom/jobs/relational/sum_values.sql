SELECT product_id, unit_currency, sum(quantity)::BIGINT AS units,
       sum(unit_amount::DECIMAL(28, 2) * quantity)::DECIMAL(38, 2) AS amount
FROM order_lines
GROUP BY product_id, unit_currency
