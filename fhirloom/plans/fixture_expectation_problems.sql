-- Expected staging fields that differ from staging of the document's own records.
WITH docs AS (
    SELECT row_number() OVER () AS doc, * FROM fixture_document
),
recs AS (
    SELECT d.doc, r.source_table, r.fields FROM docs d, unnest(d.access_content) u(r)
),
policies AS (
    SELECT doc,
           list_filter(fields, lambda f: f.name = 'access_policy_id')[1].value AS access_policy_id,
           list_filter(fields, lambda f: f.name = 'access_description')[1].value AS access_description,
           list_filter(fields, lambda f: f.name = 'data_use_accession')[1].value AS data_use_accession,
           list_filter(fields, lambda f: f.name = 'data_use_permission')[1].value AS data_use_permission,
           list_filter(fields, lambda f: f.name = 'data_use_modifier')[1].value AS data_use_modifier,
           list_filter(fields, lambda f: f.name = 'website')[1].value AS website,
           list_filter(fields, lambda f: f.name = 'disease_limitation')[1].value AS disease_limitation
    FROM recs WHERE source_table = 'access_policy'
),
studies AS (
    SELECT doc,
           list_filter(fields, lambda f: f.name = 'study_id')[1].value AS study_id,
           list_filter(fields, lambda f: f.name = 'study_title')[1].value AS study_title,
           list_filter(fields, lambda f: f.name = 'study_code')[1].value AS study_code,
           list_filter(fields, lambda f: f.name = 'study_short_name')[1].value AS study_short_name,
           list_filter(fields, lambda f: f.name = 'citation_statement')[1].value AS citation_statement,
           list_filter(fields, lambda f: f.name = 'website')[1].value AS website,
           list_filter(fields, lambda f: f.name = 'parent_study')[1].value AS parent_study,
           list_filter(fields, lambda f: f.name = 'study_description')[1].value AS study_description,
           list_filter(fields, lambda f: f.name = 'access_policy_id')[1].value AS access_policy_id,
           list_filter(fields, lambda f: f.name = 'acknowledgments')[1].value AS acknowledgments,
           list_filter(fields, lambda f: f.name = 'do_id')[1].value AS do_id
    FROM recs WHERE source_table = 'study'
),
staged AS (
    SELECT doc, 'stg_consent' AS model, access_policy_id AS id, kv.field, kv.actual FROM policies,
      unnest([
        {'field': 'id', 'actual': access_policy_id},
        {'field': 'access_policy_id', 'actual': access_policy_id},
        {'field': 'data_use_accession', 'actual': data_use_accession},
        {'field': 'data_use_permission', 'actual': data_use_permission},
        {'field': 'data_use_modifier', 'actual': data_use_modifier},
        {'field': 'disease_limitation', 'actual': disease_limitation},
        {'field': 'access_description', 'actual': access_description},
        {'field': 'website', 'actual': website}
      ]) u(kv)
    UNION ALL
    SELECT doc, 'stg_research_study', study_id, kv.field, kv.actual FROM studies,
      unnest([
        {'field': 'id', 'actual': study_id},
        {'field': 'study_id', 'actual': study_id},
        {'field': 'study_id_system', 'actual': '${GLOBAL_ID_PREFIX}/' || study_id},
        {'field': 'study_short_name_system', 'actual': '${SYSTEM_PREFIX}/' || study_short_name},
        {'field': 'study_code_system', 'actual': '${SYSTEM_PREFIX}/' || study_code || '/researchstudy'},
        {'field': 'short_name', 'actual': study_short_name},
        {'field': 'study_code', 'actual': study_code},
        {'field': 'access_policy_id', 'actual': access_policy_id},
        {'field': 'title', 'actual': study_title},
        {'field': 'part_of', 'actual': parent_study},
        {'field': 'acknowledgments', 'actual': acknowledgments},
        {'field': 'website', 'actual': website},
        {'field': 'description', 'actual': study_description},
        {'field': 'citation_statement', 'actual': citation_statement},
        {'field': 'status', 'actual': 'completed'},
        {'field': 'do_id', 'actual': do_id}
      ]) u(kv)
),
expected AS (
    SELECT d.doc, d.name AS doc_name, r.source_table AS model,
           list_filter(r.fields, lambda f: f.name = 'id')[1].value AS id, r.fields
    FROM docs d, unnest(d.resource_content) u(r)
    WHERE r.source_table IN ('stg_consent', 'stg_research_study')
),
expected_fields AS (
    SELECT e.doc, e.doc_name, e.model, e.id, f.name AS field, f.value AS expected
    FROM expected e, unnest(e.fields) u(f)
    WHERE f.name NOT IN ('_source_system', 'meta_last_updated')
),
columns AS (
    SELECT * FROM (VALUES
        ('stg_consent', 'id'),
        ('stg_consent', 'access_policy_id'),
        ('stg_consent', 'data_use_accession'),
        ('stg_consent', 'data_use_permission'),
        ('stg_consent', 'data_use_modifier'),
        ('stg_consent', 'disease_limitation'),
        ('stg_consent', 'access_description'),
        ('stg_consent', 'website'),
        ('stg_consent', '_source_system'),
        ('stg_consent', 'meta_last_updated'),
        ('stg_research_study', 'id'),
        ('stg_research_study', 'study_id'),
        ('stg_research_study', 'study_id_system'),
        ('stg_research_study', 'study_short_name_system'),
        ('stg_research_study', 'study_code_system'),
        ('stg_research_study', 'short_name'),
        ('stg_research_study', 'study_code'),
        ('stg_research_study', 'access_policy_id'),
        ('stg_research_study', 'title'),
        ('stg_research_study', 'part_of'),
        ('stg_research_study', 'acknowledgments'),
        ('stg_research_study', 'website'),
        ('stg_research_study', 'description'),
        ('stg_research_study', 'citation_statement'),
        ('stg_research_study', 'status'),
        ('stg_research_study', 'do_id'),
        ('stg_research_study', '_source_system'),
        ('stg_research_study', 'meta_last_updated')
    ) v(model, field)
)
SELECT doc_name, model, id, field, 'unknown_field' AS problem, expected, CAST(NULL AS VARCHAR) AS actual
FROM expected_fields x
WHERE NOT EXISTS (SELECT 1 FROM columns c WHERE c.model = x.model AND c.field = x.field)
UNION ALL
SELECT doc_name, model, id, 'id', 'no_row', id, NULL FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.doc = e.doc AND s.model = e.model AND s.id = e.id)
UNION ALL
SELECT x.doc_name, x.model, x.id, x.field, 'mismatch', x.expected, s.actual
FROM expected_fields x JOIN staged s ON s.doc = x.doc AND s.model = x.model AND s.id = x.id AND s.field = x.field
WHERE x.expected IS DISTINCT FROM s.actual
