WITH named AS (
    SELECT *, coalesce(nullif(name_override, ''), chart) AS base,
           CASE WHEN fullname_override <> '' THEN fullname_override
                WHEN contains(release_name, base) THEN release_name
                ELSE release_name || '-' || base END AS long_name,
           regexp_replace(long_name[:63], '-$', '') AS full_name
    FROM release_actions WHERE chart IS NOT NULL
)
SELECT action_id, regexp_replace(base[:63], '-$', '') AS short_name, full_name,
       replace(chart || '-' || chart_version, '+', '_') AS chart_label,
       count(DISTINCT release_name) OVER (PARTITION BY namespace_name, full_name) > 1 AS collides
FROM named
