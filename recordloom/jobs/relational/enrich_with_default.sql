SELECT l.line_id, l.order_id, l.product_id, p.product_id IS NOT NULL AS product_found,
       coalesce(p.product_name, '<missing>') AS product_name,
       (l.unit_amount::DECIMAL(28, 2) * l.quantity)::DECIMAL(38, 2) AS subtotal
FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id
