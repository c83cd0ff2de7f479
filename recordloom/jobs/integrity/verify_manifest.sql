SELECT site, file_path,
       CASE WHEN trusted.body IS NULL THEN 'unexpected' WHEN delivered.body IS NULL THEN 'missing'
            WHEN trusted.body = delivered.body THEN 'ok' ELSE 'mismatch' END AS verdict,
       sha256(trusted.body) AS expected_sha256, sha256(delivered.body) AS actual_sha256
FROM (FROM site_files WHERE snapshot_no = 1) trusted
FULL JOIN (FROM site_files WHERE snapshot_no = 2) delivered USING (site, file_path)
