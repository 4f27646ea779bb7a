-- Keys added, removed or changed between the full build and the incremental one.
WITH latest AS (
    SELECT access_policy_id, access_description, data_use_accession, data_use_permission,
           data_use_modifier, website, disease_limitation
    FROM (
        SELECT *, row_number() OVER (PARTITION BY access_policy_id ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM policy_change
    ) WHERE rn = 1
),
old AS (SELECT id, resource_type, regexp_replace(resource, '"lastUpdated":"[^"]*",?', '') AS doc FROM ${SQL_fhir_resources}),
new AS (SELECT id, resource_type, regexp_replace(resource, '"lastUpdated":"[^"]*",?', '') AS doc FROM ${SQL_incremental_resources}),
a AS (SELECT id, resource_type, doc, count(*) AS n FROM old GROUP BY ALL),
b AS (SELECT id, resource_type, doc, count(*) AS n FROM new GROUP BY ALL),
j AS (
    SELECT coalesce(a.id, b.id) AS id, coalesce(a.resource_type, b.resource_type) AS resource_type,
           a.n AS n_old, b.n AS n_new
    FROM a FULL OUTER JOIN b
      ON a.id IS NOT DISTINCT FROM b.id AND a.resource_type IS NOT DISTINCT FROM b.resource_type AND a.doc = b.doc
),
k AS (
    SELECT id, resource_type, bool_or(n_old IS NOT NULL) AS in_old, bool_or(n_new IS NOT NULL) AS in_new,
           bool_or(coalesce(n_old, 0) <> coalesce(n_new, 0)) AS differs
    FROM j GROUP BY id, resource_type
)
SELECT id, resource_type,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' WHEN differs THEN 'changed' END AS change
FROM k WHERE NOT in_old OR NOT in_new OR differs
