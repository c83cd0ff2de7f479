SELECT min(doc_id) AS doc_id, count(*) AS copies, strlen(text) AS size_bytes, sha256(text) AS sha256
FROM documents WHERE text IS NOT NULL GROUP BY text
UNION ALL
SELECT doc_id, 1, NULL, NULL FROM documents WHERE text IS NULL
