WITH typed AS (
    SELECT DISTINCT command_id, amount::DECIMAL(28, 4) * 100 AS cents,
           regexp_replace(currency, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS code
    FROM order_commands WHERE kind = 'AddLine'
), judged AS (
    SELECT *, CASE WHEN cents IS NULL OR cents < 0 THEN 'bad_amount'
                   WHEN coalesce(code, '') = '' THEN 'blank_currency'
                   WHEN NOT regexp_full_match(code, '[A-Za-z]{3}') THEN 'bad_currency' END AS reject_reason
    FROM typed
)
SELECT command_id,
       CASE WHEN reject_reason IS NOT NULL THEN NULL
            WHEN cents % 2 = 0.5 THEN floor(cents) * 0.01 ELSE round(cents) * 0.01 END::DECIMAL(18, 2) AS unit_amount,
       CASE WHEN reject_reason IS NULL THEN upper(code) END AS unit_currency,
       reject_reason
FROM judged
