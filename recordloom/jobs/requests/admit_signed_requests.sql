WITH key_bytes AS (
    SELECT [greatest(unicode('made-up-test-key'[i]), 0) FOR i IN range(1, 65)] AS bytes
), pads AS (
    SELECT unhex(array_to_string([printf('%02x', xor(b, 54)) FOR b IN bytes], '')) AS inner_pad,
           unhex(array_to_string([printf('%02x', xor(b, 92)) FOR b IN bytes], '')) AS outer_pad
    FROM key_bytes
), signed AS (
    SELECT DISTINCT *,
           encode(concat_ws(chr(10), sender, seq_no, nonce, epoch_us(sent_at), request_url, coalesce(body, '')))
               AS message
    FROM api_requests
), checked AS (
    SELECT *, CASE WHEN sender IS NULL OR seq_no IS NULL OR nonce IS NULL OR sent_at IS NULL OR auth_tag IS NULL
                   THEN 'unsigned'
                   WHEN auth_tag <> unhex(sha256(
                       (SELECT outer_pad FROM pads) || unhex(sha256((SELECT inner_pad FROM pads) || message))
                   )) THEN 'bad_tag'
                   WHEN abs(epoch_us(received_at) - epoch_us(sent_at)) > 300000000 THEN 'stale' END AS fault
    FROM signed
)
SELECT request_id, sender,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_number() OVER (PARTITION BY fault, sender, nonce ORDER BY request_id) > 1 THEN 'reused_nonce'
            WHEN seq_no <= max(seq_no) OVER earlier THEN 'old_sequence'
            ELSE 'accepted' END AS verdict
FROM checked
WINDOW earlier AS (PARTITION BY fault, sender ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
