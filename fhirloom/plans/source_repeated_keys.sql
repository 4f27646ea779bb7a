-- Non-NULL key values held by more than one row of an entity table.
SELECT 'access_policy' AS table_name, 'access_policy_id' AS "column", access_policy_id AS value, count(*) AS n
FROM access_policy WHERE access_policy_id IS NOT NULL GROUP BY access_policy_id HAVING count(*) > 1
UNION ALL SELECT 'study', 'study_id', study_id, count(*) FROM study WHERE study_id IS NOT NULL GROUP BY study_id HAVING count(*) > 1
UNION ALL SELECT 'subject', 'subject_id', subject_id, count(*) FROM subject WHERE subject_id IS NOT NULL GROUP BY subject_id HAVING count(*) > 1
UNION ALL SELECT 'biosample', 'sample_id', sample_id, count(*) FROM biosample WHERE sample_id IS NOT NULL GROUP BY sample_id HAVING count(*) > 1
