SELECT cid, cname FROM school_classes WHERE cid IN (SELECT cid FROM students)
