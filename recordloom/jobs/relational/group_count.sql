SELECT cid, count(sname) AS named_students FROM students GROUP BY cid
