-- Website values that fail the URI check (the CURIE pattern).
SELECT * FROM (
    SELECT 'access_policy' AS table_name, 'website' AS "column", website AS value_to_check FROM access_policy
    UNION ALL SELECT 'study', 'website', website FROM study
)
WHERE value_to_check IS NOT NULL
  AND NOT regexp_full_match(value_to_check, '[A-Za-z][A-Za-z0-9+.\-]*:[^ \t\n\x0B\f\r]+')
