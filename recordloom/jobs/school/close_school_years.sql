WITH final AS (
    SELECT entry_id, cid, sage, CASE WHEN sage >= 18 THEN 1 WHEN sage >= 16 THEN 19 - sage END AS left_in_year
    FROM students
)
SELECT
    entry_id,
    cid,
    sage + coalesce(left_in_year - 1, 3) AS sage,
    left_in_year,
    (SELECT count(*) FROM final WHERE left_in_year IS NULL) AS enrolled_total,
    (SELECT count(*) FROM school_classes WHERE cid IN (SELECT cid FROM final WHERE left_in_year IS NULL)) AS class_total
FROM final
