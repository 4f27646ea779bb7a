-- Study external ids with the system their prefix resolves to; registry fan-out kept.
WITH reg AS (SELECT trim(lower(curie_prefix)) AS k, fhir_system FROM prefix_fhir_systems)
SELECT e.Study_study_id AS study_id, e.external_id,
       '${SOURCE_TAG}' AS _source_system, TIMESTAMP '${AS_OF}' AS meta_last_updated,
       r.fhir_system AS system_prefix
FROM study_external_id e
LEFT JOIN reg r
  ON r.k = CASE WHEN contains(e.external_id, ':') THEN trim(lower(split_part(e.external_id, ':', 1))) END
