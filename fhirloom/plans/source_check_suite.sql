-- Failures of every declared source check, one row per check.
SELECT *, failures = 0 AS passed FROM (
SELECT 'access_policy' AS table_name, 'access_policy_id' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM access_policy WHERE access_policy_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'access_policy' AS table_name, 'data_use_permission' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM access_policy WHERE data_use_permission IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'access_policy' AS table_name, 'data_use_accession' AS "column", 'curie' AS "check", CAST((SELECT count(*) FROM access_policy WHERE data_use_accession IS NOT NULL AND NOT regexp_full_match(data_use_accession, '[A-Za-z][A-Za-z0-9+.\-]*:[^ \t\n\x0B\f\r]+')) AS BIGINT) AS failures
UNION ALL
SELECT 'access_policy' AS table_name, 'website' AS "column", 'uri' AS "check", CAST((SELECT count(*) FROM access_policy WHERE website IS NOT NULL AND NOT regexp_full_match(website, '[A-Za-z][A-Za-z0-9+.\-]*:[^ \t\n\x0B\f\r]+')) AS BIGINT) AS failures
UNION ALL
SELECT 'access_policy' AS table_name, 'access_policy_id' AS "column", 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT 1 FROM access_policy WHERE access_policy_id IS NOT NULL GROUP BY access_policy_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'study' AS table_name, 'study_id' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM study WHERE study_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'study' AS table_name, 'study_title' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM study WHERE study_title IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'study' AS table_name, 'study_code' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM study WHERE study_code IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'study' AS table_name, 'study_description' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM study WHERE study_description IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'study' AS table_name, 'website' AS "column", 'uri' AS "check", CAST((SELECT count(*) FROM study WHERE website IS NOT NULL AND NOT regexp_full_match(website, '[A-Za-z][A-Za-z0-9+.\-]*:[^ \t\n\x0B\f\r]+')) AS BIGINT) AS failures
UNION ALL
SELECT 'study' AS table_name, 'study_id' AS "column", 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT 1 FROM study WHERE study_id IS NOT NULL GROUP BY study_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'study' AS table_name, 'parent_study' AS "column", 'relationships' AS "check", CAST((SELECT count(*) FROM study c WHERE c.parent_study IS NOT NULL AND NOT EXISTS (SELECT 1 FROM study p WHERE p.study_id = c.parent_study)) AS BIGINT) AS failures
UNION ALL
SELECT 'study' AS table_name, 'access_policy_id' AS "column", 'relationships' AS "check", CAST((SELECT count(*) FROM study c WHERE c.access_policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM access_policy p WHERE p.access_policy_id = c.access_policy_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'study_external_id' AS table_name, 'Study_study_id' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM study_external_id WHERE Study_study_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'study_external_id' AS table_name, 'external_id' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM study_external_id WHERE external_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'study_external_id' AS table_name, 'external_id' AS "column", 'curie' AS "check", CAST((SELECT count(*) FROM study_external_id WHERE external_id IS NOT NULL AND NOT regexp_full_match(external_id, '[A-Za-z][A-Za-z0-9+.\-]*:[^ \t\n\x0B\f\r]+')) AS BIGINT) AS failures
UNION ALL
SELECT 'study_external_id' AS table_name, 'Study_study_id,external_id' AS "column", 'unique_combination' AS "check", CAST((SELECT count(*) FROM (SELECT 1 FROM study_external_id GROUP BY Study_study_id, external_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'study_external_id' AS table_name, 'Study_study_id' AS "column", 'relationships' AS "check", CAST((SELECT count(*) FROM study_external_id c WHERE c.Study_study_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM study p WHERE p.study_id = c.Study_study_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'study_program' AS table_name, 'Study_study_id' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM study_program WHERE Study_study_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'study_program' AS table_name, 'program' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM study_program WHERE program IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'study_program' AS table_name, 'program' AS "column", 'accepted_values' AS "check", CAST((SELECT count(DISTINCT program) FROM study_program WHERE program IS NOT NULL AND program NOT IN ('include', 'kf', 'other')) AS BIGINT) AS failures
UNION ALL
SELECT 'study_program' AS table_name, 'Study_study_id,program' AS "column", 'unique_combination' AS "check", CAST((SELECT count(*) FROM (SELECT 1 FROM study_program GROUP BY Study_study_id, program HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'study_program' AS table_name, 'Study_study_id' AS "column", 'relationships' AS "check", CAST((SELECT count(*) FROM study_program c WHERE c.Study_study_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM study p WHERE p.study_id = c.Study_study_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'subject' AS table_name, 'subject_id' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM subject WHERE subject_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'subject' AS table_name, 'subject_type' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM subject WHERE subject_type IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'subject' AS table_name, 'subject_type' AS "column", 'accepted_values' AS "check", CAST((SELECT count(DISTINCT subject_type) FROM subject WHERE subject_type IS NOT NULL AND subject_type NOT IN ('participant', 'non_participant', 'cell_line', 'animal_model', 'group', 'other')) AS BIGINT) AS failures
UNION ALL
SELECT 'subject' AS table_name, 'organism_type' AS "column", 'curie' AS "check", CAST((SELECT count(*) FROM subject WHERE organism_type IS NOT NULL AND NOT regexp_full_match(organism_type, '[A-Za-z][A-Za-z0-9+.\-]*:[^ \t\n\x0B\f\r]+')) AS BIGINT) AS failures
UNION ALL
SELECT 'subject' AS table_name, 'subject_id' AS "column", 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT 1 FROM subject WHERE subject_id IS NOT NULL GROUP BY subject_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'subject' AS table_name, 'access_policy_id' AS "column", 'relationships' AS "check", CAST((SELECT count(*) FROM subject c WHERE c.access_policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM access_policy p WHERE p.access_policy_id = c.access_policy_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'subject' AS table_name, 'study_id' AS "column", 'relationships' AS "check", CAST((SELECT count(*) FROM subject c WHERE c.study_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM study p WHERE p.study_id = c.study_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'subject_external_id' AS table_name, 'Subject_subject_id' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM subject_external_id WHERE Subject_subject_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'subject_external_id' AS table_name, 'external_id' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM subject_external_id WHERE external_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'subject_external_id' AS table_name, 'external_id' AS "column", 'curie' AS "check", CAST((SELECT count(*) FROM subject_external_id WHERE external_id IS NOT NULL AND NOT regexp_full_match(external_id, '[A-Za-z][A-Za-z0-9+.\-]*:[^ \t\n\x0B\f\r]+')) AS BIGINT) AS failures
UNION ALL
SELECT 'subject_external_id' AS table_name, 'Subject_subject_id,external_id' AS "column", 'unique_combination' AS "check", CAST((SELECT count(*) FROM (SELECT 1 FROM subject_external_id GROUP BY Subject_subject_id, external_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'subject_external_id' AS table_name, 'Subject_subject_id' AS "column", 'relationships' AS "check", CAST((SELECT count(*) FROM subject_external_id c WHERE c.Subject_subject_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subject p WHERE p.subject_id = c.Subject_subject_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'biosample' AS table_name, 'sample_id' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM biosample WHERE sample_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'biosample' AS table_name, 'sample_type' AS "column", 'not_null' AS "check", CAST((SELECT count(*) FROM biosample WHERE sample_type IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'biosample' AS table_name, 'availablity_status' AS "column", 'accepted_values' AS "check", CAST((SELECT count(DISTINCT availablity_status) FROM biosample WHERE availablity_status IS NOT NULL AND availablity_status NOT IN ('available', 'unavailable')) AS BIGINT) AS failures
UNION ALL
SELECT 'biosample' AS table_name, 'sample_type' AS "column", 'curie' AS "check", CAST((SELECT count(*) FROM biosample WHERE sample_type IS NOT NULL AND NOT regexp_full_match(sample_type, '[A-Za-z][A-Za-z0-9+.\-]*:[^ \t\n\x0B\f\r]+')) AS BIGINT) AS failures
UNION ALL
SELECT 'biosample' AS table_name, 'sample_id' AS "column", 'unique' AS "check", CAST((SELECT count(*) FROM (SELECT 1 FROM biosample WHERE sample_id IS NOT NULL GROUP BY sample_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'biosample' AS table_name, 'parent_sample_id' AS "column", 'relationships' AS "check", CAST((SELECT count(*) FROM biosample c WHERE c.parent_sample_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM biosample p WHERE p.sample_id = c.parent_sample_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'biosample' AS table_name, 'access_policy_id' AS "column", 'relationships' AS "check", CAST((SELECT count(*) FROM biosample c WHERE c.access_policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM access_policy p WHERE p.access_policy_id = c.access_policy_id)) AS BIGINT) AS failures
UNION ALL
SELECT 'biosample' AS table_name, 'study_id' AS "column", 'relationships' AS "check", CAST((SELECT count(*) FROM biosample c WHERE c.study_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM study p WHERE p.study_id = c.study_id)) AS BIGINT) AS failures
)
