SELECT count(*) AS row_count FROM order_lines
