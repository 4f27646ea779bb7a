-- Groups of rows equal in every column (NULLs equal), with their size.
SELECT 'access_policy' AS table_name, CAST(access_policy_id AS VARCHAR) AS first_value, count(*) AS n FROM access_policy
GROUP BY access_policy_id, access_description, data_use_accession, data_use_permission, data_use_modifier, website, disease_limitation HAVING count(*) > 1
UNION ALL SELECT 'study', CAST(study_id AS VARCHAR), count(*) FROM study
GROUP BY study_id, study_title, study_code, study_short_name, citation_statement, website, parent_study, study_description, access_policy_id, acknowledgments, do_id HAVING count(*) > 1
UNION ALL SELECT 'study_external_id', CAST(Study_study_id AS VARCHAR), count(*) FROM study_external_id
GROUP BY Study_study_id, external_id HAVING count(*) > 1
UNION ALL SELECT 'study_program', CAST(Study_study_id AS VARCHAR), count(*) FROM study_program
GROUP BY Study_study_id, program HAVING count(*) > 1
UNION ALL SELECT 'subject', CAST(subject_id AS VARCHAR), count(*) FROM subject
GROUP BY subject_id, subject_type, organism_type, access_policy_id, study_id HAVING count(*) > 1
UNION ALL SELECT 'subject_external_id', CAST(Subject_subject_id AS VARCHAR), count(*) FROM subject_external_id
GROUP BY Subject_subject_id, external_id HAVING count(*) > 1
UNION ALL SELECT 'biosample', CAST(sample_id AS VARCHAR), count(*) FROM biosample
GROUP BY sample_id, biospecimen_collection_id, parent_sample_id, sample_type, availablity_status, quantity_number, quantity_unit, access_policy_id, study_id HAVING count(*) > 1
