SELECT DISTINCT request_id,
       CASE WHEN body_digest IS NULL THEN 'undeclared'
            WHEN NOT regexp_full_match(body_digest, '(sha256:)?[0-9a-fA-F]{64}') THEN 'malformed'
            WHEN lower(right(body_digest, 64)) = sha256(coalesce(body, '')) THEN 'ok'
            ELSE 'mismatch' END AS verdict
FROM api_requests WHERE body IS NOT NULL OR body_digest IS NOT NULL
