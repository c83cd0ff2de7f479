WITH tested AS (
    SELECT entry_id, sname IS NULL AS sname_not_null, sage IS NULL AS sage_not_null, cid IS NULL AS cid_not_null,
           length(sname) > 50 AS sname_length, sid < 0 AS sid_unsigned, cid < 0 AS cid_unsigned,
           sage < 0 OR sage > 255 AS sage_range, gender NOT IN ('male', 'female') AS gender_enum,
           sage < 6 OR sage > 120 AS check_school_age, sage < 18 AND birth IS NULL AS check_minor_has_birth
    FROM students
)
SELECT entry_id, constraint_name
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE entry_id) INTO NAME constraint_name VALUE is_broken)
WHERE is_broken
