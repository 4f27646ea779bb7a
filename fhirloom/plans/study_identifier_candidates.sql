-- Every candidate identifier of every study: global id, study code, external ids.
SELECT study_id, '${GLOBAL_ID_PREFIX}/' || study_id AS system, study_id AS value FROM study
UNION ALL
SELECT study_id, '${SYSTEM_PREFIX}/' || study_code || '/researchstudy', study_code
FROM study WHERE study_code IS NOT NULL
UNION ALL
SELECT study_id, system_prefix, external_id FROM ${SQL_study_external_id_staging}
WHERE external_id IS NOT NULL
