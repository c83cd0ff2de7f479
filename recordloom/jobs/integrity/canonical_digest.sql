WITH records AS (
    SELECT request_id, [
        nfc_normalize(regexp_replace(regexp_replace(field, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g'))
        FOR field IN [tenant_id::VARCHAR, epoch_us(sent_at)::VARCHAR, http_method, request_url, body]
    ] AS fields
    FROM api_requests
)
SELECT DISTINCT request_id,
       sha256(array_to_string([coalesce(strlen(field) || ':' || field, '-') FOR field IN fields], '')) AS digest
FROM records
