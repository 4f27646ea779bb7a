-- access_policy as it reads back from CSV: empty strings become NULL.
SELECT nullif(access_policy_id, '') AS access_policy_id, nullif(access_description, '') AS access_description,
       nullif(data_use_accession, '') AS data_use_accession, nullif(data_use_permission, '') AS data_use_permission,
       nullif(data_use_modifier, '') AS data_use_modifier, nullif(website, '') AS website,
       nullif(disease_limitation, '') AS disease_limitation
FROM access_policy
