WITH typed AS (
    SELECT DISTINCT command_id, order_id, product_id, quantity, amount::DECIMAL(28, 4) * 100 AS cents,
           regexp_replace(currency, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS code
    FROM order_commands WHERE kind = 'AddLine'
), priced AS (
    SELECT *,
           CASE WHEN cents IS NULL OR cents < 0 THEN 'bad_amount'
                WHEN coalesce(code, '') = '' THEN 'blank_currency'
                WHEN NOT regexp_full_match(code, '[A-Za-z]{3}') THEN 'bad_currency' END AS money_fault,
           CASE WHEN money_fault IS NOT NULL THEN NULL
                WHEN cents % 2 = 0.5 THEN floor(cents) * 0.01
                ELSE round(cents) * 0.01 END::DECIMAL(18, 2) AS unit_amount,
           CASE WHEN money_fault IS NULL THEN upper(code) END AS unit_currency
    FROM typed
), judged AS (
    SELECT p.*, CASE WHEN money_fault IS NOT NULL THEN money_fault
                     WHEN h.order_id IS NULL THEN 'unknown_order'
                     WHEN h.order_status <> 'Draft' THEN 'not_draft'
                     WHEN unit_currency <> h.currency THEN 'currency_mismatch'
                     WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
                     WHEN product_id IS NULL THEN 'no_product' END AS reject_reason
    FROM priced p LEFT JOIN order_headers h ON h.order_id = p.order_id
)
SELECT command_id, order_id, unit_amount, unit_currency,
       CASE WHEN reject_reason IS NULL THEN unit_amount::DECIMAL(28, 2) * quantity END::DECIMAL(38, 2) AS subtotal,
       reject_reason
FROM judged
