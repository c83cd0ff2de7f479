SELECT *, 'check_school_age' AS constraint_name FROM students WHERE sage < 6 OR sage > 120
UNION ALL
SELECT *, 'check_minor_has_birth' FROM students WHERE sage < 18 AND birth IS NULL
