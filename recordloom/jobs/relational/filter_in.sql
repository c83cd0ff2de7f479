SELECT entry_id, sname, sage, cid FROM students WHERE cid IN (1001, 1003)
