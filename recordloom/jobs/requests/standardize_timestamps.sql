SELECT DISTINCT request_id,
       strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f0+00:00') AS received_at,
       strftime(sent_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f0+00:00') AS sent_at,
       strftime(token_expires_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f0+00:00') AS token_expires_at
FROM api_requests
