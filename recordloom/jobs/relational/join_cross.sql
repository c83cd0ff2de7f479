WITH grid AS (
    SELECT cid, unnest((SELECT list(DISTINCT sage) FROM students WHERE sage BETWEEN 0 AND 255)) AS sage
    FROM school_classes
)
SELECT cid, sage, count(entry_id) AS student_count FROM grid LEFT JOIN students USING (cid, sage) GROUP BY cid, sage
