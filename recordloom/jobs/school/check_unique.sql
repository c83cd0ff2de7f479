SELECT 'primary_sid' AS constraint_name, min(entry_id) AS first_entry_id, sid, NULL AS sname, NULL AS sage,
       count(*) AS row_count
FROM students GROUP BY sid HAVING count(*) > 1 OR sid IS NULL
UNION ALL
SELECT 'unique_name_age', min(entry_id), NULL, sname, sage, count(*)
FROM students WHERE sname IS NOT NULL AND sage IS NOT NULL GROUP BY sname, sage HAVING count(*) > 1
