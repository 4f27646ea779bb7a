-- (owner, value) pairs held by more than one row of a link table; NULLs equal.
SELECT 'study_external_id' AS table_name, Study_study_id AS owner_id, external_id AS value, count(*) AS n
FROM study_external_id GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'study_program', Study_study_id, program, count(*) FROM study_program GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'subject_external_id', Subject_subject_id, external_id, count(*) FROM subject_external_id GROUP BY ALL HAVING count(*) > 1
