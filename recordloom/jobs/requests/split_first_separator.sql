WITH lines AS (
    SELECT DISTINCT request_id, coalesce(body, '') AS line, regexp_extract(line, '^[^,;|]*') AS head
    FROM api_requests WHERE http_method = 'POST' AND request_url = '/pairs'
)
SELECT request_id, if(head = line, -1, length(head))::INT AS separator_at, head,
       if(head = line, NULL, line[length(head) + 2:]) AS tail
FROM lines
