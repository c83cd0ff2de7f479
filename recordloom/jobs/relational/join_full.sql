SELECT CASE WHEN s.cid = c.cid THEN 'both' WHEN c.cid IS NULL THEN 'student_only' ELSE 'class_only' END AS match_kind,
       entry_id, sid, sname, sage, coalesce(s.cid, c.cid) AS cid, cname
FROM students s FULL JOIN school_classes c ON c.cid = s.cid
