-- Load report: every routed record with its key, acceptance and reasons.
WITH recs AS (
    SELECT doc_name, position, source_table, fields FROM ${SQL_fixture_section_records}
    WHERE section = 'access_content'
)
SELECT table_name, doc_name, position, row_key, len(reasons) = 0 AS accepted, reasons FROM (
SELECT 'access_policy' AS table_name, doc_name, position, access_policy_id AS row_key, list_sort(list_distinct(list_filter([CASE WHEN access_policy_id IS NULL THEN 'null:access_policy_id' END, CASE WHEN data_use_permission IS NULL THEN 'null:data_use_permission' END, CASE WHEN count(*) OVER (PARTITION BY access_policy_id) > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL))) AS reasons FROM (SELECT doc_name, position, list_filter(fields, lambda f: f.name = 'access_policy_id')[1].value AS access_policy_id, list_filter(fields, lambda f: f.name = 'access_description')[1].value AS access_description, list_filter(fields, lambda f: f.name = 'data_use_accession')[1].value AS data_use_accession, list_filter(fields, lambda f: f.name = 'data_use_permission')[1].value AS data_use_permission, list_filter(fields, lambda f: f.name = 'data_use_modifier')[1].value AS data_use_modifier, list_filter(fields, lambda f: f.name = 'website')[1].value AS website, list_filter(fields, lambda f: f.name = 'disease_limitation')[1].value AS disease_limitation FROM recs WHERE source_table = 'access_policy')
UNION ALL
SELECT 'study' AS table_name, doc_name, position, study_id AS row_key, list_sort(list_distinct(list_filter([CASE WHEN study_id IS NULL THEN 'null:study_id' END, CASE WHEN study_title IS NULL THEN 'null:study_title' END, CASE WHEN study_code IS NULL THEN 'null:study_code' END, CASE WHEN study_description IS NULL THEN 'null:study_description' END, CASE WHEN count(*) OVER (PARTITION BY study_id) > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL))) AS reasons FROM (SELECT doc_name, position, list_filter(fields, lambda f: f.name = 'study_id')[1].value AS study_id, list_filter(fields, lambda f: f.name = 'study_title')[1].value AS study_title, list_filter(fields, lambda f: f.name = 'study_code')[1].value AS study_code, list_filter(fields, lambda f: f.name = 'study_short_name')[1].value AS study_short_name, list_filter(fields, lambda f: f.name = 'citation_statement')[1].value AS citation_statement, list_filter(fields, lambda f: f.name = 'website')[1].value AS website, list_filter(fields, lambda f: f.name = 'parent_study')[1].value AS parent_study, list_filter(fields, lambda f: f.name = 'study_description')[1].value AS study_description, list_filter(fields, lambda f: f.name = 'access_policy_id')[1].value AS access_policy_id, list_filter(fields, lambda f: f.name = 'acknowledgments')[1].value AS acknowledgments, list_filter(fields, lambda f: f.name = 'do_id')[1].value AS do_id FROM recs WHERE source_table = 'study')
UNION ALL
SELECT 'study_external_id' AS table_name, doc_name, position, Study_study_id || '|' || external_id AS row_key, list_sort(list_distinct(list_filter([CASE WHEN Study_study_id IS NULL THEN 'null:Study_study_id' END, CASE WHEN external_id IS NULL THEN 'null:external_id' END, CASE WHEN count(*) OVER (PARTITION BY Study_study_id, external_id) > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL))) AS reasons FROM (SELECT doc_name, position, list_filter(fields, lambda f: f.name = 'Study_study_id')[1].value AS Study_study_id, list_filter(fields, lambda f: f.name = 'external_id')[1].value AS external_id FROM recs WHERE source_table = 'study_external_id')
)
