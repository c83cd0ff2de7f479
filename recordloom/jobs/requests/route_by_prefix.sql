SELECT DISTINCT request_id,
       nullif(regexp_extract(request_url, '^(/proxy/legacy/|/proxy/|/static/)'), '') AS matched_prefix,
       CASE matched_prefix WHEN '/proxy/legacy/' THEN 'http://old.example' || request_url
                           WHEN '/proxy/' THEN 'http://app.example/' || request_url[8:]
                           WHEN '/static/' THEN 'http://cdn.example/assets/' || request_url[9:] END AS upstream_url
FROM api_requests
