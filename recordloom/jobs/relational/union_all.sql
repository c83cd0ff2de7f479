SELECT cid FROM students UNION ALL SELECT cid FROM school_classes
