-- One registry entry per external id, by program, then pattern, then position.
WITH links AS (
    SELECT row_number() OVER () AS rid, class, owner_id, external_id, prefix,
           CASE WHEN contains(external_id, ':') THEN substr(external_id, instr(external_id, ':') + 1) END AS rest
    FROM ${SQL_external_id_prefixes}
),
study_programs AS (SELECT Study_study_id AS study_id, program FROM study_program),
owner_programs AS (
    SELECT 'study' AS class, study_id AS owner_id, program FROM study_programs
    UNION
    SELECT 'subject', s.subject_id, p.program FROM subject s JOIN study_programs p ON p.study_id = s.study_id
),
applying AS (
    SELECT l.rid, r.position, r.fhir_system,
           r.program IS NULL AS no_program, r.value_pattern IS NULL AS no_pattern
    FROM links l
    JOIN curie_registry r ON r.class = l.class AND trim(lower(r.curie_prefix)) = l.prefix
    WHERE (r.program IS NULL OR EXISTS (
              SELECT 1 FROM owner_programs o
              WHERE o.class = l.class AND o.owner_id = l.owner_id AND o.program = r.program))
      AND (r.value_pattern IS NULL OR coalesce(regexp_matches(l.rest, r.value_pattern), false))
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY no_program, no_pattern, position) AS rn FROM applying
),
chosen AS (
    SELECT c.rid, c.fhir_system, c.position,
           EXISTS (SELECT 1 FROM applying a WHERE a.rid = c.rid AND a.no_program = c.no_program
                   AND a.no_pattern = c.no_pattern AND a.fhir_system IS DISTINCT FROM c.fhir_system) AS ambiguous
    FROM ranked c WHERE c.rn = 1
)
SELECT l.class, l.owner_id, l.external_id, c.fhir_system, c.position, coalesce(c.ambiguous, false) AS ambiguous
FROM links l LEFT JOIN chosen c ON c.rid = l.rid
