SELECT cid FROM students UNION SELECT cid FROM school_classes
