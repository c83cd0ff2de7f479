SELECT entry_id, sname, sage, cid FROM students WHERE sname LIKE 'K_l%'
