WITH terms AS (
    SELECT site, snapshot_no, file_path,
           unnest(regexp_extract_all(
               regexp_replace(body, '([\x{4E00}-\x{9FFF}])', ' \1 ', 'g'), '[\p{L}\p{N}]+'
           )) AS written
    FROM site_files WHERE ends_with(file_path, '.md') AND snapshot_no IN (1, 2)
)
SELECT site, translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
       count(DISTINCT file_path) FILTER (snapshot_no = 2) AS page_count,
       count(*) FILTER (snapshot_no = 2) AS hits,
       hits - count(*) FILTER (snapshot_no = 1) AS hits_change
FROM terms
GROUP BY site, term
