WITH changed AS (
    SELECT if(p.product_id IS NULL, 'DELETE', 'UPDATE') AS operation, l.line_id,
           l.unit_amount AS old_amount, p.price AS new_amount
    FROM order_lines l
    LEFT JOIN products p ON p.product_id = l.product_id
    LEFT JOIN order_headers h ON h.order_id = l.order_id
    WHERE p.product_id IS NULL OR h.order_status = 'Draft' AND p.price <> l.unit_amount
), trail AS (
    SELECT 'row' AS audit_level, *, 1::BIGINT AS row_count FROM changed
    UNION ALL
    SELECT 'statement', operation, NULL, NULL, NULL, count(line_id)
    FROM (VALUES ('DELETE'), ('UPDATE')) statements(operation) LEFT JOIN changed USING (operation)
    GROUP BY operation
)
SELECT *, '[lines] ' || operation AS message FROM trail
