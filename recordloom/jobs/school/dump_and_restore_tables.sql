SELECT entry_id, sid, sname, sage, coalesce(gender, 'male') AS gender, cid, birth, cname,
       '学生表' AS table_comment, '主键ID' AS key_comment
FROM students LEFT JOIN school_classes USING (cid)
