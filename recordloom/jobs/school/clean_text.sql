-- DuckDB maps sharp s (code point 223) to its capital, which Unicode's simple mapping does not.
SELECT entry_id,
       nullif(regexp_replace(sname, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS clean_name,
       list_aggregate([upper(part) FOR part IN string_split(clean_name, chr(223))], 'string_agg', chr(223))
           AS upper_name,
       CASE WHEN clean_name IS NULL THEN 'blank_name' END AS reject_reason
FROM students
