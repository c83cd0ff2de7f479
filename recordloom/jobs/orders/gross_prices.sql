SELECT line_id, unit_currency, unit_amount AS net_unit,
       (unit_amount::DECIMAL(20, 2) * 1.13)::DECIMAL(22, 4) AS gross_unit,
       (gross_unit * quantity)::DECIMAL(38, 4) AS gross_line
FROM order_lines
