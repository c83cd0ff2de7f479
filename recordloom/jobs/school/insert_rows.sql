SELECT cid, cname FROM school_classes
UNION
SELECT cid, 'unnamed' FROM students WHERE cid IS NOT NULL AND cid NOT IN (SELECT cid FROM school_classes)
