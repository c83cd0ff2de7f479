SELECT entry_id, sid, sname, sage, cid, cname FROM students RIGHT JOIN school_classes USING (cid)
