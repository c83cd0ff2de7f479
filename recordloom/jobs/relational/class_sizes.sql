SELECT cid, cname, count(entry_id) AS student_count, count(sage) AS with_age,
       coalesce(sum(sage), 0)::BIGINT AS age_sum, (SELECT count(*) FROM students) AS school_total
FROM school_classes LEFT JOIN students USING (cid)
GROUP BY cid, cname
