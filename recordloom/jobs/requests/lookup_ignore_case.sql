SELECT DISTINCT request_id, outcome,
       CASE translate(outcome, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           WHEN 'ok' THEN 200 WHEN 'not-found' THEN 404 END AS status_code
FROM api_requests
