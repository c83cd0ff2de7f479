SELECT * FROM (
    SELECT *, unnest([
        if(sname IS NULL, 'sname_not_null', NULL), if(length(sname) > 50, 'sname_length', NULL),
        if(sage IS NULL, 'sage_not_null', NULL), if(sage < 0 OR sage > 255, 'sage_range', NULL),
        if(cid IS NULL, 'cid_not_null', NULL), if(cid < 0, 'cid_unsigned', NULL),
        if(sid < 0, 'sid_unsigned', NULL), if(gender NOT IN ('male', 'female'), 'gender_enum', NULL)
    ]) AS constraint_name
    FROM students
)
WHERE constraint_name IS NOT NULL
