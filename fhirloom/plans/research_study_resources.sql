-- ResearchStudy documents, one per study row, identifiers pooled by study id.
WITH reg AS (
    SELECT trim(lower(curie_prefix)) AS k, fhir_system FROM prefix_fhir_systems
),
ext AS (
    SELECT e.Study_study_id AS study_id, r.fhir_system AS system, e.external_id AS value
    FROM study_external_id e
    LEFT JOIN reg r
      ON r.k = CASE WHEN contains(e.external_id, ':')
                    THEN trim(lower(split_part(e.external_id, ':', 1))) END
    WHERE e.external_id IS NOT NULL
),
candidates AS (
    SELECT study_id, '${GLOBAL_ID_PREFIX}/' || study_id AS system, study_id AS value FROM study
    UNION ALL
    SELECT study_id, '${SYSTEM_PREFIX}/' || study_code || '/researchstudy', study_code
    FROM study WHERE study_code IS NOT NULL
    UNION ALL
    SELECT study_id, system, value FROM ext
),
ids AS (
    SELECT study_id,
           list({'system': system, 'value': value} ORDER BY system NULLS LAST, value NULLS LAST)
               AS identifier
    FROM candidates
    GROUP BY study_id
)
SELECT s.study_id AS id,
       'ResearchStudy' AS resource_type,
       s.access_policy_id AS access_policy_id,
       CAST(json_strip_nulls(to_json({
           'resourceType': 'ResearchStudy',
           'id': s.study_id,
           'meta': {'profile': ['${STUDY_PROFILE}']},
           'identifier': coalesce(i.identifier, []),
           'status': 'completed'
       })) AS VARCHAR) AS resource
FROM study s
LEFT JOIN ids i ON i.study_id = s.study_id
