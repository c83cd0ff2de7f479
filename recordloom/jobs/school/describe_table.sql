WITH columns AS (
    SELECT unnest(range(7)) AS position,
           unnest(['entry_id', 'sid', 'sname', 'sage', 'gender', 'cid', 'birth']) AS column_name,
           unnest(['bigint', 'bigint', 'string', 'int', 'string', 'bigint', 'timestamp_ntz']) AS data_type,
           unnest([count(entry_id), count(sid), count(sname), count(sage), count(gender), count(cid), count(birth)])
               AS filled_rows
    FROM students
), lines AS (
    SELECT string_agg(chr(10) || '  ' || column_name || ' ' || upper(data_type), ',' ORDER BY position) AS text
    FROM columns
)
SELECT column_name, data_type, filled_rows,
       'CREATE TABLE students (' || (SELECT text FROM lines) || ')' || chr(10) || 'USING parquet' AS definition
FROM columns
