SELECT doc_id, strlen(text) AS size_bytes, sha256(text) AS sha256 FROM documents
