SELECT entry_id, sname, sage, cid FROM students WHERE cid NOT IN (1001, 1003)
