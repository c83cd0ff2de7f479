SELECT * FROM students WHERE sage IS NULL OR sage >= 18
