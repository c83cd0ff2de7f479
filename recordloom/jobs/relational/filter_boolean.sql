SELECT entry_id, sname, sage, cid FROM students WHERE (sage < 18 AND NOT gender = 'male') OR cid IS NULL
