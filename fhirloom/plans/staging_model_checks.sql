-- Failures of the declared checks of the two staging models.
WITH c AS (SELECT * FROM ${SQL_consent_staging}),
s AS (SELECT * FROM ${SQL_research_study_staging}),
checks AS (
    SELECT 'stg_consent' AS model, 'id' AS "column", 'not_null' AS "check", (SELECT count(*) FROM c WHERE id IS NULL) AS failures
    UNION ALL SELECT 'stg_consent', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM c WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'stg_consent', 'access_policy_id', 'not_null', (SELECT count(*) FROM c WHERE access_policy_id IS NULL)
    UNION ALL SELECT 'stg_consent', 'access_policy_id', 'unique', (SELECT count(*) FROM (SELECT access_policy_id FROM c WHERE access_policy_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_consent', 'data_use_permission', 'not_null', (SELECT count(*) FROM c WHERE data_use_permission IS NULL)
    UNION ALL SELECT 'stg_consent', 'meta_last_updated', 'not_null', (SELECT count(*) FROM c WHERE meta_last_updated IS NULL)
    UNION ALL SELECT 'stg_consent', '_source_system', 'not_null', (SELECT count(*) FROM c WHERE _source_system IS NULL)
    UNION ALL SELECT 'stg_consent', '_source_system', 'accepted_values', (SELECT count(DISTINCT _source_system) FROM c WHERE _source_system NOT IN ('${SOURCE_TAG}'))
    UNION ALL SELECT 'stg_research_study', 'id', 'not_null', (SELECT count(*) FROM s WHERE id IS NULL)
    UNION ALL SELECT 'stg_research_study', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM s WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'stg_research_study', 'study_code', 'not_null', (SELECT count(*) FROM s WHERE study_code IS NULL)
    UNION ALL SELECT 'stg_research_study', 'title', 'not_null', (SELECT count(*) FROM s WHERE title IS NULL)
    UNION ALL SELECT 'stg_research_study', 'description', 'not_null', (SELECT count(*) FROM s WHERE description IS NULL)
    UNION ALL SELECT 'stg_research_study', 'status', 'not_null', (SELECT count(*) FROM s WHERE status IS NULL)
    UNION ALL SELECT 'stg_research_study', 'access_policy_id', 'not_null', (SELECT count(*) FROM s WHERE access_policy_id IS NULL)
    UNION ALL SELECT 'stg_research_study', 'access_policy_id', 'unique', (SELECT count(*) FROM (SELECT access_policy_id FROM s WHERE access_policy_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
SELECT model, "column", "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
