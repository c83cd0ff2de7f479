SELECT 'all' AS union_kind, cid FROM (SELECT cid FROM students UNION ALL SELECT cid FROM school_classes)
UNION ALL
SELECT 'distinct', cid FROM (SELECT cid FROM students UNION SELECT cid FROM school_classes)
