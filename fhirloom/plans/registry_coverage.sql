-- Per class and prefix: id rows, resolved rows and registry entries.
WITH links AS (SELECT class, prefix, count(*) AS id_rows FROM ${SQL_external_id_prefixes} GROUP BY ALL),
entries AS (SELECT class, trim(lower(curie_prefix)) AS k, count(*) AS n FROM curie_registry GROUP BY ALL)
SELECT l.class, l.prefix, l.id_rows,
       CASE WHEN coalesce(e.n, 0) > 0 THEN l.id_rows ELSE 0 END AS resolved_rows,
       coalesce(e.n, 0) AS entries
FROM links l LEFT JOIN entries e ON e.class = l.class AND e.k = l.prefix
