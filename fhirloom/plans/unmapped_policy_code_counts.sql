-- Policy codes with no code-map row, per column, with their policy row counts.
SELECT "column", value, count(*) AS policy_rows FROM (
    SELECT 'data_use_permission' AS "column", data_use_permission AS value FROM access_policy
    UNION ALL SELECT 'data_use_modifier', data_use_modifier FROM access_policy
    UNION ALL SELECT 'disease_limitation', disease_limitation FROM access_policy
)
WHERE value IS NOT NULL AND value NOT IN (SELECT local_code FROM harmony WHERE local_code IS NOT NULL)
GROUP BY "column", value
