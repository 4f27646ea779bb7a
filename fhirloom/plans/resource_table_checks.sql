-- Failures of the declared output checks of the three resource models.
WITH resource AS (SELECT * FROM ${SQL_fhir_resources}),
consent AS (SELECT * FROM resource WHERE resource_type = 'Consent'),
researchstudy AS (SELECT * FROM resource WHERE resource_type = 'ResearchStudy'),
checks AS (
    SELECT 'consent' AS model, 'id' AS "column", 'not_null' AS "check", (SELECT count(*) FROM consent WHERE id IS NULL) AS failures
    UNION ALL SELECT 'consent', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM consent WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'consent', 'resource_type', 'not_null', (SELECT count(*) FROM consent WHERE resource_type IS NULL)
    UNION ALL SELECT 'consent', 'resource_type', 'accepted_values', (SELECT count(DISTINCT resource_type) FROM consent WHERE resource_type NOT IN ('Consent'))
    UNION ALL SELECT 'consent', 'access_policy_id', 'not_null', (SELECT count(*) FROM consent WHERE access_policy_id IS NULL)
    UNION ALL SELECT 'consent', 'access_policy_id', 'unique', (SELECT count(*) FROM (SELECT access_policy_id FROM consent WHERE access_policy_id IS NOT NULL GROUP BY access_policy_id HAVING count(*) > 1))
    UNION ALL SELECT 'consent', 'resource', 'not_null', (SELECT count(*) FROM consent WHERE resource IS NULL)
    UNION ALL SELECT 'researchstudy', 'id', 'not_null', (SELECT count(*) FROM researchstudy WHERE id IS NULL)
    UNION ALL SELECT 'researchstudy', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM researchstudy WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'researchstudy', 'resource_type', 'not_null', (SELECT count(*) FROM researchstudy WHERE resource_type IS NULL)
    UNION ALL SELECT 'researchstudy', 'resource_type', 'accepted_values', (SELECT count(DISTINCT resource_type) FROM researchstudy WHERE resource_type NOT IN ('ResearchStudy'))
    UNION ALL SELECT 'researchstudy', 'access_policy_id', 'not_null', (SELECT count(*) FROM researchstudy WHERE access_policy_id IS NULL)
    UNION ALL SELECT 'researchstudy', 'access_policy_id', 'unique', (SELECT count(*) FROM (SELECT access_policy_id FROM researchstudy WHERE access_policy_id IS NOT NULL GROUP BY access_policy_id HAVING count(*) > 1))
    UNION ALL SELECT 'researchstudy', 'resource', 'not_null', (SELECT count(*) FROM researchstudy WHERE resource IS NULL)
    UNION ALL SELECT 'resource', 'id', 'not_null', (SELECT count(*) FROM resource WHERE id IS NULL)
    UNION ALL SELECT 'resource', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM resource WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'resource', 'resource_type', 'not_null', (SELECT count(*) FROM resource WHERE resource_type IS NULL)
    UNION ALL SELECT 'resource', 'resource_type', 'accepted_values', (SELECT count(DISTINCT resource_type) FROM resource WHERE resource_type NOT IN ('Consent', 'ResearchStudy'))
    UNION ALL SELECT 'resource', 'access_policy_id', 'not_null', (SELECT count(*) FROM resource WHERE access_policy_id IS NULL)
    UNION ALL SELECT 'resource', 'resource', 'not_null', (SELECT count(*) FROM resource WHERE resource IS NULL)
    UNION ALL SELECT 'resource', 'id,resource_type', 'unique_combination', (SELECT count(*) FROM (SELECT 1 FROM resource GROUP BY id, resource_type HAVING count(*) > 1))
)
SELECT model, "column", "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
