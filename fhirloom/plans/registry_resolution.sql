-- Every external id paired with each registry entry of its class and prefix.
WITH links AS (
    SELECT class, owner_id, external_id, prefix FROM ${SQL_external_id_prefixes}
)
SELECT l.class, l.owner_id, l.external_id, l.prefix, r.fhir_system, r.position
FROM links l
LEFT JOIN curie_registry r ON r.class = l.class AND trim(lower(r.curie_prefix)) = l.prefix
