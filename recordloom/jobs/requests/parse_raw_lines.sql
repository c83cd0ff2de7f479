WITH lines AS (
    SELECT DISTINCT request_id, coalesce(body, '') AS line
    FROM api_requests WHERE http_method = 'POST' AND request_url = '/pairs'
), parsed AS (
    SELECT *, regexp_extract(line, '^[^,;|]*') AS head,
           try_cast(regexp_extract(line, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*,', 1) AS INT) AS first,
           try_cast(regexp_extract(line, '^[^,]*,[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS INT) AS second,
           try_cast(regexp_extract(line, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS INT) AS whole
    FROM lines
)
SELECT request_id, if(head = line, -1, length(head))::INT AS separator_at, head,
       if(head = line, NULL, line[length(head) + 2:]) AS tail,
       first IS NOT NULL AND second IS NOT NULL AS is_pair,
       if(is_pair, first, NULL) AS left_value, if(is_pair, second, NULL) AS right_value,
       coalesce(whole, -1) AS single_value
FROM parsed
