SELECT entry_id, sname, sage,
       row_number() OVER (ORDER BY sname NULLS LAST, sage DESC NULLS LAST, entry_id) AS sort_position
FROM students
