WITH found AS (
    SELECT file_id, regexp_extract_all(body, '\]\(<?([^)\n]+?)>?\)', 1) AS targets
    FROM site_files WHERE ends_with(file_path, '.md')
), links AS (
    SELECT file_id, generate_subscripts(targets, 1)::INT AS link_no,
           regexp_replace(unnest(targets), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS trimmed
    FROM found
), cleaned AS (
    SELECT *, regexp_replace(trimmed, '^<|>$', '', 'g') AS link_target,
           translate(link_target, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM links
)
SELECT file_id, link_no, link_target, split_part(link_target, '#', 1) AS link_path,
       nullif(split_part(link_target, '#', 2), '') AS fragment,
       CASE WHEN regexp_matches(folded, '^(http|https|mailto):') THEN 'external'
            WHEN starts_with(folded, '#') THEN 'anchor'
            WHEN regexp_matches(
                split_part(folded, '#', 1),
                '(\.(cs|csproj|slnx|sql|txt|ps1|sh|ya?ml|json|xml)|/(dockerfile|apt-install-retry))$'
            ) THEN 'source'
            ELSE 'other' END AS link_class
FROM cleaned
