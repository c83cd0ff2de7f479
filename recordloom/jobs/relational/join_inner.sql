SELECT entry_id, sid, sname, sage, cid, cname FROM students JOIN school_classes USING (cid)
