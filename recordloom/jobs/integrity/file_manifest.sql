SELECT site, snapshot_no, file_path, strlen(body) AS size_bytes, sha256(body) AS sha256 FROM site_files
