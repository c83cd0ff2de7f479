WITH tested AS (
    SELECT entry_id, sname, sage, cid,
           sname IS NOT NULL AS has_name,
           (sage < 18 AND NOT gender = 'male') OR cid IS NULL AS minor_or_unplaced,
           sname LIKE 'K_l%' AS name_like,
           cid IN (1001, 1003) AS in_classes,
           cid NOT IN (1001, 1003) AS not_in_classes,
           cid NOT IN (1001, NULL) AS not_in_with_null,
           cid BETWEEN 1001 AND 1010 AS class_range
    FROM students
)
SELECT filter_name, entry_id, sname, sage, cid
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (entry_id, sname, sage, cid)) INTO NAME filter_name VALUE is_selected)
WHERE is_selected
