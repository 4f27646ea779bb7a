-- Each study row with the Consent id of every policy row of its policy.
SELECT s.study_id, s.access_policy_id, p.access_policy_id AS consent_id
FROM study s LEFT JOIN access_policy p ON p.access_policy_id = s.access_policy_id
