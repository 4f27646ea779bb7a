-- access_policy records of all documents as typed rows.
WITH recs AS (
    SELECT doc_name, position, source_table, fields FROM ${SQL_fixture_section_records}
    WHERE section = 'access_content'
)
SELECT list_filter(fields, lambda f: f.name = 'access_policy_id')[1].value AS access_policy_id, list_filter(fields, lambda f: f.name = 'access_description')[1].value AS access_description, list_filter(fields, lambda f: f.name = 'data_use_accession')[1].value AS data_use_accession, list_filter(fields, lambda f: f.name = 'data_use_permission')[1].value AS data_use_permission, list_filter(fields, lambda f: f.name = 'data_use_modifier')[1].value AS data_use_modifier, list_filter(fields, lambda f: f.name = 'website')[1].value AS website, list_filter(fields, lambda f: f.name = 'disease_limitation')[1].value AS disease_limitation FROM recs WHERE source_table = 'access_policy'
