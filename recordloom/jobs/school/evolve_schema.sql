SELECT entry_id, sid, sname, sage::BIGINT AS age, gender, birth::DATE AS birthday, true AS is_enrolled FROM students
