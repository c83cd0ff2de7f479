WITH asked AS (
    SELECT DISTINCT request_id, split_part(request_url, '?', 1) AS path,
           [part[6:] FOR part IN string_split(request_url[length(path) + 2:], '&') IF part LIKE 'take=%'][1] AS take
    FROM api_requests WHERE http_method = 'GET'
), listings AS (
    SELECT request_id, CASE WHEN coalesce(take, '') = '' THEN 2
                            WHEN regexp_full_match(take, '[+-]?[0-9]+') THEN try_cast(take AS INT) END AS size
    FROM asked WHERE path = '/products'
), ranked AS (
    SELECT *, (row_number() OVER (ORDER BY product_id))::INT AS item_no FROM products
)
SELECT request_id, 1 AS item_no, if(product_id IS NULL, 404, 200) AS http_status, product_id, product_name, price
FROM asked LEFT JOIN products
  ON product_id = try_cast(regexp_extract(path, '^/products/([+-]?[0-9]+)$', 1) AS INT)
WHERE path LIKE '/products/%'
UNION ALL
SELECT request_id, item_no, 200, product_id, product_name, price
FROM listings JOIN ranked ON item_no <= least(greatest(size, 1), 50) WHERE size IS NOT NULL
UNION ALL
SELECT request_id, 1, 400, NULL, NULL, NULL FROM listings WHERE size IS NULL
