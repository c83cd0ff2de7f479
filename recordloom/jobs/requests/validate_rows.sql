SELECT DISTINCT request_id, args.buyer AS buyer, args.color AS color, args.quantity AS quantity,
       CASE WHEN regexp_full_match(coalesce(buyer, ''), '[\t-\r\x{85}\p{Z}]*') THEN 'name_required'
            WHEN regexp_full_match(color, '[Rr][Ee][Dd]') THEN 'color_denied'
            WHEN quantity IS NULL OR quantity < 1 THEN 'quantity_not_positive'
            WHEN quantity > 100 THEN 'quantity_over_limit' END AS reject_reason
FROM api_requests WHERE http_method = 'POST' AND request_url = '/orders'
