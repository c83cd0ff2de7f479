SELECT h.order_id, h.customer_id, h.currency, h.order_status,
       coalesce(list({
           'line_id': l.line_id, 'product_id': l.product_id, 'quantity': l.quantity,
           'unit_price': {'amount': l.unit_amount, 'currency': l.unit_currency}
       } ORDER BY l.line_id) FILTER (l.line_id IS NOT NULL), []) AS order_items
FROM order_headers h LEFT JOIN order_lines l USING (order_id)
GROUP BY ALL
