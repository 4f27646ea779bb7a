-- Registry entries and their problems.
WITH r AS (
    SELECT *, trim(lower(curie_prefix)) AS k, program IS NULL AND value_pattern IS NULL AS catch_all
    FROM curie_registry
),
marked AS (
    SELECT position,
           CASE WHEN count(*) OVER (PARTITION BY class, k, program, value_pattern) > 1 THEN 'duplicate_entry' END AS p1,
           CASE WHEN program IS NOT NULL AND program NOT IN ('include', 'kf', 'other') THEN 'unknown_program' END AS p2,
           CASE WHEN trim(curie_prefix) = '' THEN 'empty_prefix' END AS p3,
           CASE WHEN NOT regexp_matches(fhir_system, '^(http|https|urn):.', 'is') THEN 'non_absolute_uri' END AS p4,
           CASE WHEN catch_all AND count(*) FILTER (WHERE catch_all) OVER (PARTITION BY class, k) > 1 THEN 'extra_catch_all' END AS p5,
           CASE WHEN catch_all AND max(CASE WHEN NOT catch_all THEN position END) OVER (PARTITION BY class, k) > position
                THEN 'catch_all_not_last' END AS p6
    FROM r
)
SELECT position, problem FROM (
    SELECT position, unnest([p1, p2, p3, p4, p5, p6]) AS problem FROM marked
) WHERE problem IS NOT NULL
