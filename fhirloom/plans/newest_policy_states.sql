-- The newest change row of each policy.
SELECT access_policy_id, change_id, changed_at, access_description, data_use_accession,
       data_use_permission, data_use_modifier, website, disease_limitation
FROM (
    SELECT *, row_number() OVER (PARTITION BY access_policy_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM policy_change
) WHERE rn = 1
