WITH listed AS (
    SELECT *, replace(replace(replace(file_path, '\', '\\'), chr(10), '\n'), chr(13), '\r') AS written
    FROM site_files WHERE snapshot_no = 1
)
SELECT site, row_number() OVER (PARTITION BY site ORDER BY encode(file_path)) AS line_no,
       if(written = file_path, '', '\') || sha256(listed.body) || '  ' || written AS line_text, file_path,
       CASE WHEN delivered.body IS NULL THEN 'missing'
            WHEN delivered.body = listed.body THEN 'ok' ELSE 'mismatch' END AS verdict
FROM listed LEFT JOIN (SELECT * FROM site_files WHERE snapshot_no = 2) delivered USING (site, file_path)
