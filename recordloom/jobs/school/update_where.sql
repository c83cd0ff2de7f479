SELECT * REPLACE (if(cid > 0, try(sage + 1), sage) AS sage, if(cid > 0, coalesce(gender, 'male'), gender) AS gender)
FROM students
