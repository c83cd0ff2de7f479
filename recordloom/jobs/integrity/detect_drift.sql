WITH checksums AS (
    SELECT *, sha256(nfc_normalize(regexp_replace(regexp_replace(body, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g')))
               AS checksum
    FROM site_files
)
SELECT site, file_path, earlier.checksum AS old_checksum, later.checksum AS new_checksum
FROM checksums earlier JOIN checksums later USING (site, file_path)
WHERE earlier.snapshot_no = 1 AND later.snapshot_no = 2 AND earlier.checksum <> later.checksum
