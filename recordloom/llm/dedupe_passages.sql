WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS position, unnest(words) AS word FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS sequence
    FROM words
), judged AS (
    SELECT *, position + 20 <= n_words
                  AND row_number() OVER (PARTITION BY sequence ORDER BY doc_id, position) > 1 AS starts_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY position ROWS 19 PRECEDING) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
