SELECT s.entry_id, s.sid, s.sname, s.sage, s.cid, if(c.cid = 1001, 'renamed', c.cname) AS cname
FROM students s LEFT JOIN school_classes c ON c.cid = s.cid
WHERE c.cid IS DISTINCT FROM 1004 AND s.sage IS DISTINCT FROM 5
