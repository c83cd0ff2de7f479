SELECT entry_id, sid, sname AS student_name, sage AS age, cname AS class_name
FROM students JOIN school_classes USING (cid)
