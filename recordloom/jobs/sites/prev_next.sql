WITH menus AS (
    SELECT file_id, string_split(body, chr(10)) AS texts FROM site_files WHERE ends_with(file_path, '_sidebar.md')
), lines AS (
    SELECT file_id, generate_subscripts(texts, 1) AS line_no,
           trim(unnest(texts), ' ' || chr(9) || chr(13) || chr(65279)) AS line
    FROM menus
), parsed AS (
    SELECT file_id, line_no, regexp_extract(line, '^- \[[^\]]*\]\(<?([^)]+?)>?\)$', 1) AS link_target,
           last_value(nullif(regexp_extract(line, '^- \*\*(.+)\*\*$', 1), '') IGNORE NULLS)
               OVER (PARTITION BY file_id ORDER BY line_no) AS chapter
    FROM lines
)
SELECT file_id, (row_number() OVER menu)::INT AS entry_no, link_target, chapter,
       lag(link_target) OVER menu AS prev_target, lag(chapter) OVER menu AS prev_chapter,
       lead(link_target) OVER menu AS next_target, lead(chapter) OVER menu AS next_chapter
FROM parsed
WHERE link_target <> '' AND NOT regexp_matches(translate(link_target, 'HTPSMAILO', 'htpsmailo'), '^(https?:|mailto:|#)')
WINDOW menu AS (PARTITION BY file_id ORDER BY line_no)
