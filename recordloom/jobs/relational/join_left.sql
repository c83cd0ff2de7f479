SELECT entry_id, sid, sname, sage, cid, cname FROM students LEFT JOIN school_classes USING (cid)
