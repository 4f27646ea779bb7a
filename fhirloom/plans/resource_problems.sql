-- Structural problems of every built document, one row per problem.
WITH r AS (SELECT * FROM ${SQL_fhir_resources}),
required AS (
    SELECT * FROM (VALUES
        ('Consent', 'resourceType'), ('Consent', 'id'), ('Consent', 'status'),
        ('Consent', 'scope'), ('Consent', 'provision'),
        ('ResearchStudy', 'resourceType'), ('ResearchStudy', 'id'), ('ResearchStudy', 'status')
    ) v(resource_type, k)
),
statuses AS (
    SELECT * FROM (VALUES
        ('Consent', 'draft'), ('Consent', 'proposed'), ('Consent', 'active'), ('Consent', 'rejected'),
        ('Consent', 'inactive'), ('Consent', 'entered-in-error'),
        ('ResearchStudy', 'active'), ('ResearchStudy', 'administratively-completed'),
        ('ResearchStudy', 'approved'), ('ResearchStudy', 'closed-to-accrual'),
        ('ResearchStudy', 'closed-to-accrual-and-intervention'), ('ResearchStudy', 'completed'),
        ('ResearchStudy', 'disapproved'), ('ResearchStudy', 'in-review'),
        ('ResearchStudy', 'temporarily-closed-to-accrual'),
        ('ResearchStudy', 'temporarily-closed-to-accrual-and-intervention'), ('ResearchStudy', 'withdrawn')
    ) v(resource_type, status)
)
SELECT r.id, r.resource_type, q.k AS path, 'missing' AS problem
FROM r JOIN required q ON q.resource_type = r.resource_type
WHERE json_extract(r.resource, '$$.' || q.k) IS NULL OR json_type(json_extract(r.resource, '$$.' || q.k)) = 'NULL'
UNION ALL
SELECT id, resource_type, 'id', 'id_mismatch' FROM r
WHERE json_extract_string(resource, '$$.id') IS NOT NULL AND json_extract_string(resource, '$$.id') IS DISTINCT FROM id
UNION ALL
SELECT id, resource_type, 'resourceType', 'type_mismatch' FROM r
WHERE json_extract_string(resource, '$$.resourceType') IS NOT NULL
  AND json_extract_string(resource, '$$.resourceType') IS DISTINCT FROM resource_type
UNION ALL
SELECT id, resource_type, 'status', 'bad_status' FROM r
WHERE resource_type IN ('Consent', 'ResearchStudy')
  AND json_extract_string(resource, '$$.status') IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM statuses s WHERE s.resource_type = r.resource_type
                  AND s.status = json_extract_string(r.resource, '$$.status'))
UNION ALL
SELECT r.id, r.resource_type, substr(t.fullkey, 3) AS path, 'empty'
FROM r, json_tree(r.resource) t
WHERE (t.type = 'ARRAY' AND json_array_length(t.value) = 0) OR (t.type = 'VARCHAR' AND t.value = '""')
