SELECT s.entry_id, s.sid AS student_no, s.sname AS student_name, s.sage AS age FROM students AS s
