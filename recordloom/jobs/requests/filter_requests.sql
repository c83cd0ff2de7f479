WITH judged AS (
    SELECT DISTINCT request_id, tenant_id,
           CASE WHEN token_expires_at IS NULL OR received_at >= token_expires_at THEN 'unauthorized'
                WHEN tenant_id IS NULL OR tenant_id NOT IN (SELECT customer_id FROM order_headers) THEN 'unknown_tenant'
                WHEN regexp_full_match(coalesce(args.buyer, ''), '[\t-\r\x{85}\p{Z}]*') THEN 'name_required'
                WHEN regexp_full_match(args.color, '[Rr][Ee][Dd]') THEN 'color_denied'
                WHEN args.quantity IS NULL OR args.quantity < 1 THEN 'quantity_not_positive'
                WHEN args.quantity > 100 THEN 'quantity_over_limit' END AS reject_reason
    FROM api_requests WHERE http_method = 'POST' AND request_url = '/orders'
)
SELECT request_id, tenant_id,
       CASE WHEN reject_reason IS NULL THEN 200 WHEN reject_reason = 'unauthorized' THEN 401
            WHEN reject_reason = 'unknown_tenant' THEN 403 ELSE 400 END AS http_status,
       reject_reason
FROM judged
