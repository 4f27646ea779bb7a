-- Registry keys claimed by several rows and the identifier rows they add.
WITH claimed AS (
    SELECT trim(lower(curie_prefix)) AS prefix, count(*) AS registry_rows
    FROM prefix_fhir_systems GROUP BY 1 HAVING count(*) > 1
),
ids AS (
    SELECT trim(lower(split_part(external_id, ':', 1))) AS prefix, count(*) AS id_rows
    FROM study_external_id WHERE contains(external_id, ':') GROUP BY 1
)
SELECT c.prefix, c.registry_rows, coalesce(i.id_rows, 0) AS id_rows,
       coalesce(i.id_rows, 0) * (c.registry_rows - 1) AS extra_rows
FROM claimed c LEFT JOIN ids i ON i.prefix = c.prefix
