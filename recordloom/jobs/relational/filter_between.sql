SELECT entry_id, sname, sage, cid FROM students WHERE cid BETWEEN 1001 AND 1010
