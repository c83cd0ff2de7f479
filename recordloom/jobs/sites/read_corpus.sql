SELECT site, snapshot_no, file_path, body, strlen(body) AS size_bytes FROM site_files
