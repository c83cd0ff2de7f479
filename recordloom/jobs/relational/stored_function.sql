SELECT sage, count(*) AS student_count, count(*) / (SELECT count(*) FROM students) AS share FROM students GROUP BY sage
