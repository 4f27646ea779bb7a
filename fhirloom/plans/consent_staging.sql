-- Consent staging rows, one per access_policy row.
SELECT access_policy_id AS id, access_policy_id, data_use_accession, data_use_permission,
       data_use_modifier, disease_limitation, access_description, website,
       '${SOURCE_TAG}' AS _source_system, TIMESTAMP '${AS_OF}' AS meta_last_updated
FROM access_policy
