-- Rejected source rows with every reason a typed store would refuse them.
SELECT * FROM (
SELECT 'access_policy' AS table_name, CAST(access_policy_id AS VARCHAR) AS row_key, list_sort(list_distinct(list_filter([CASE WHEN access_policy_id IS NULL THEN 'null:access_policy_id' END, CASE WHEN data_use_permission IS NULL THEN 'null:data_use_permission' END, CASE WHEN count(*) OVER (PARTITION BY access_policy_id) > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL))) AS reasons FROM access_policy
UNION ALL
SELECT 'study' AS table_name, CAST(study_id AS VARCHAR) AS row_key, list_sort(list_distinct(list_filter([CASE WHEN study_id IS NULL THEN 'null:study_id' END, CASE WHEN study_title IS NULL THEN 'null:study_title' END, CASE WHEN study_code IS NULL THEN 'null:study_code' END, CASE WHEN study_description IS NULL THEN 'null:study_description' END, CASE WHEN count(*) OVER (PARTITION BY study_id) > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL))) AS reasons FROM study
UNION ALL
SELECT 'study_external_id' AS table_name, Study_study_id || '|' || external_id AS row_key, list_sort(list_distinct(list_filter([CASE WHEN Study_study_id IS NULL THEN 'null:Study_study_id' END, CASE WHEN external_id IS NULL THEN 'null:external_id' END, CASE WHEN count(*) OVER (PARTITION BY Study_study_id, external_id) > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL))) AS reasons FROM study_external_id
UNION ALL
SELECT 'study_program' AS table_name, Study_study_id || '|' || program AS row_key, list_sort(list_distinct(list_filter([CASE WHEN Study_study_id IS NULL THEN 'null:Study_study_id' END, CASE WHEN program IS NULL THEN 'null:program' END, CASE WHEN length(program) > 7 THEN 'length:program' END, CASE WHEN program IS NOT NULL AND program NOT IN ('include', 'kf', 'other') THEN 'enum:program' END, CASE WHEN count(*) OVER (PARTITION BY Study_study_id, program) > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL))) AS reasons FROM study_program
UNION ALL
SELECT 'subject' AS table_name, CAST(subject_id AS VARCHAR) AS row_key, list_sort(list_distinct(list_filter([CASE WHEN subject_id IS NULL THEN 'null:subject_id' END, CASE WHEN subject_type IS NULL THEN 'null:subject_type' END, CASE WHEN length(subject_type) > 15 THEN 'length:subject_type' END, CASE WHEN subject_type IS NOT NULL AND subject_type NOT IN ('participant', 'non_participant', 'cell_line', 'animal_model', 'group', 'other') THEN 'enum:subject_type' END, CASE WHEN count(*) OVER (PARTITION BY subject_id) > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL))) AS reasons FROM subject
UNION ALL
SELECT 'subject_external_id' AS table_name, Subject_subject_id || '|' || external_id AS row_key, list_sort(list_distinct(list_filter([CASE WHEN Subject_subject_id IS NULL THEN 'null:Subject_subject_id' END, CASE WHEN external_id IS NULL THEN 'null:external_id' END, CASE WHEN count(*) OVER (PARTITION BY Subject_subject_id, external_id) > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL))) AS reasons FROM subject_external_id
UNION ALL
SELECT 'biosample' AS table_name, CAST(sample_id AS VARCHAR) AS row_key, list_sort(list_distinct(list_filter([CASE WHEN sample_id IS NULL THEN 'null:sample_id' END, CASE WHEN sample_type IS NULL THEN 'null:sample_type' END, CASE WHEN length(availablity_status) > 11 THEN 'length:availablity_status' END, CASE WHEN availablity_status IS NOT NULL AND availablity_status NOT IN ('available', 'unavailable') THEN 'enum:availablity_status' END, CASE WHEN count(*) OVER (PARTITION BY sample_id) > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL))) AS reasons FROM biosample
) WHERE len(reasons) > 0
