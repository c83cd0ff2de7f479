WITH parsed AS (
    SELECT DISTINCT request_id,
           try_cast(regexp_extract(body, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*,', 1) AS INT) AS first,
           try_cast(regexp_extract(body, '^[^,]*,[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS INT) AS second,
           try_cast(regexp_extract(body, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS INT) AS whole
    FROM api_requests WHERE http_method = 'POST' AND request_url = '/pairs'
)
SELECT request_id, first IS NOT NULL AND second IS NOT NULL AS is_pair,
       if(is_pair, first, NULL) AS left_value, if(is_pair, second, NULL) AS right_value,
       coalesce(whole, -1) AS single_value
FROM parsed
