WITH asked AS (SELECT entry_id, nullif(sid, 0) AS sid FROM students)
SELECT entry_id,
       coalesce(sid, coalesce(max(sid) OVER (), 0) + row_number() OVER (PARTITION BY sid ORDER BY entry_id)) AS sid
FROM asked
