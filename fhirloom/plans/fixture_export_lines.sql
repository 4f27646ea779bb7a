-- JSON Lines export of resources built from the routed fixture records.
WITH recs AS (
    SELECT doc_name, position, source_table, fields FROM ${SQL_fixture_section_records}
    WHERE section = 'access_content'
),
access_policy AS (SELECT list_filter(fields, lambda f: f.name = 'access_policy_id')[1].value AS access_policy_id, list_filter(fields, lambda f: f.name = 'access_description')[1].value AS access_description, list_filter(fields, lambda f: f.name = 'data_use_accession')[1].value AS data_use_accession, list_filter(fields, lambda f: f.name = 'data_use_permission')[1].value AS data_use_permission, list_filter(fields, lambda f: f.name = 'data_use_modifier')[1].value AS data_use_modifier, list_filter(fields, lambda f: f.name = 'website')[1].value AS website, list_filter(fields, lambda f: f.name = 'disease_limitation')[1].value AS disease_limitation FROM recs WHERE source_table = 'access_policy'),
study AS (SELECT list_filter(fields, lambda f: f.name = 'study_id')[1].value AS study_id, list_filter(fields, lambda f: f.name = 'study_title')[1].value AS study_title, list_filter(fields, lambda f: f.name = 'study_code')[1].value AS study_code, list_filter(fields, lambda f: f.name = 'study_short_name')[1].value AS study_short_name, list_filter(fields, lambda f: f.name = 'citation_statement')[1].value AS citation_statement, list_filter(fields, lambda f: f.name = 'website')[1].value AS website, list_filter(fields, lambda f: f.name = 'parent_study')[1].value AS parent_study, list_filter(fields, lambda f: f.name = 'study_description')[1].value AS study_description, list_filter(fields, lambda f: f.name = 'access_policy_id')[1].value AS access_policy_id, list_filter(fields, lambda f: f.name = 'acknowledgments')[1].value AS acknowledgments, list_filter(fields, lambda f: f.name = 'do_id')[1].value AS do_id FROM recs WHERE source_table = 'study'),
study_external_id AS (SELECT list_filter(fields, lambda f: f.name = 'Study_study_id')[1].value AS Study_study_id, list_filter(fields, lambda f: f.name = 'external_id')[1].value AS external_id FROM recs WHERE source_table = 'study_external_id')
SELECT * FROM ${SQL_resource_table_json_lines}
