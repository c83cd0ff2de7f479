SELECT DISTINCT request_id, received_at, token_expires_at, received_at >= token_expires_at AS is_expired
FROM api_requests WHERE token_expires_at IS NOT NULL
