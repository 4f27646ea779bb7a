-- Current resources with Consent documents of changed policies replaced or added.
WITH latest AS (
    SELECT access_policy_id, access_description, data_use_accession, data_use_permission,
           data_use_modifier, website, disease_limitation
    FROM (
        SELECT *, row_number() OVER (PARTITION BY access_policy_id ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM policy_change
    ) WHERE rn = 1
),
changed AS (SELECT * FROM ${SQL_consent_resources_from_latest}),
cur AS (SELECT * FROM ${SQL_fhir_resources})
SELECT * FROM cur
WHERE NOT EXISTS (SELECT 1 FROM changed c WHERE c.id = cur.id AND c.resource_type = cur.resource_type)
UNION ALL
SELECT * FROM changed
