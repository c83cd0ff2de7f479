SELECT sname, count(*) AS name_count, count(DISTINCT cid) AS class_count
FROM students GROUP BY sname HAVING count(sname) >= 2
