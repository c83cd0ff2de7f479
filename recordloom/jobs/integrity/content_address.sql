SELECT file_id, 'sha256:' || sha256('file.v1' || chr(0) || body) AS address, strlen(body) AS size_bytes,
       min(snapshot_no) OVER (PARTITION BY body) AS first_snapshot_no
FROM site_files
