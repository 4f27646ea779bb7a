-- Rows with a NULL value in each column declared required.
SELECT 'access_policy' AS table_name, 'access_policy_id' AS "column", count(*) FILTER (WHERE access_policy_id IS NULL) AS null_rows FROM access_policy
UNION ALL SELECT 'access_policy', 'data_use_permission', count(*) FILTER (WHERE data_use_permission IS NULL) FROM access_policy
UNION ALL SELECT 'study', 'study_id', count(*) FILTER (WHERE study_id IS NULL) FROM study
UNION ALL SELECT 'study', 'study_title', count(*) FILTER (WHERE study_title IS NULL) FROM study
UNION ALL SELECT 'study', 'study_code', count(*) FILTER (WHERE study_code IS NULL) FROM study
UNION ALL SELECT 'study', 'study_description', count(*) FILTER (WHERE study_description IS NULL) FROM study
UNION ALL SELECT 'study_external_id', 'Study_study_id', count(*) FILTER (WHERE Study_study_id IS NULL) FROM study_external_id
UNION ALL SELECT 'study_external_id', 'external_id', count(*) FILTER (WHERE external_id IS NULL) FROM study_external_id
UNION ALL SELECT 'study_program', 'Study_study_id', count(*) FILTER (WHERE Study_study_id IS NULL) FROM study_program
UNION ALL SELECT 'study_program', 'program', count(*) FILTER (WHERE program IS NULL) FROM study_program
UNION ALL SELECT 'subject', 'subject_id', count(*) FILTER (WHERE subject_id IS NULL) FROM subject
UNION ALL SELECT 'subject', 'subject_type', count(*) FILTER (WHERE subject_type IS NULL) FROM subject
UNION ALL SELECT 'subject_external_id', 'Subject_subject_id', count(*) FILTER (WHERE Subject_subject_id IS NULL) FROM subject_external_id
UNION ALL SELECT 'subject_external_id', 'external_id', count(*) FILTER (WHERE external_id IS NULL) FROM subject_external_id
UNION ALL SELECT 'biosample', 'sample_id', count(*) FILTER (WHERE sample_id IS NULL) FROM biosample
UNION ALL SELECT 'biosample', 'sample_type', count(*) FILTER (WHERE sample_type IS NULL) FROM biosample
