WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS sequence
    FROM docs
), repeats AS (
    SELECT doc_id, count(DISTINCT position) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest([start, start + 1, start + 2]) AS position
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, sequence) > 1)
    )
    GROUP BY doc_id
), lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS normalized
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE len(normalized) > 0
), judged_lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalized)
                  > greatest(10, 0.001 * count(DISTINCT doc_id) OVER (PARTITION BY source)) AS is_boilerplate
    FROM lines
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count_if(is_boilerplate) AS n_removed_lines,
           sum(len(normalized)) FILTER (is_boilerplate) AS n_removed_words
    FROM judged_lines
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_removed_lines, 0)::BIGINT AS n_removed_lines,
           coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN line_counts USING (doc_id)
), judged AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           n_removed_words > 0
               AND (n_words - n_removed_words < 20 OR 100 * (n_words - n_removed_words) < 30 * n_words) AS depleted
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT depleted AS kept, depleted, n_removed_lines, n_removed_words
FROM judged
