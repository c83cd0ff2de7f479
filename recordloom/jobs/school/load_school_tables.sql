WITH checked AS (
    SELECT entry_id, nullif(sid, 0) AS sid, coalesce(gender, 'male') AS gender,
           CASE WHEN sid < 0 THEN 'bad_sid'
                WHEN sname IS NULL OR length(sname) > 50 THEN 'bad_name'
                WHEN sage IS NULL OR sage NOT BETWEEN 0 AND 255 THEN 'bad_age'
                WHEN gender NOT IN ('male', 'female') THEN 'bad_gender'
                WHEN cid IS NULL OR cid < 0 THEN 'bad_class' END AS fault
    FROM students
), judged AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault
                   WHEN sid IS NOT NULL AND row_number() OVER (PARTITION BY sid, fault ORDER BY entry_id) > 1
                   THEN 'duplicate_sid' END AS reject_reason
    FROM checked
)
SELECT entry_id,
       coalesce(sid, coalesce(max(sid) OVER (), 0) + row_number() OVER (PARTITION BY sid ORDER BY entry_id)) AS sid,
       gender, reject_reason
FROM judged WHERE reject_reason IS NULL
UNION ALL
SELECT entry_id, NULL, NULL, reject_reason FROM judged WHERE reject_reason IS NOT NULL
