-- Values of CURIE columns that are neither a CURIE nor a URI.
SELECT * FROM (
    SELECT 'access_policy' AS table_name, 'data_use_accession' AS "column", data_use_accession AS value_to_check FROM access_policy
    UNION ALL SELECT 'study_external_id', 'external_id', external_id FROM study_external_id
    UNION ALL SELECT 'subject', 'organism_type', organism_type FROM subject
    UNION ALL SELECT 'subject_external_id', 'external_id', external_id FROM subject_external_id
    UNION ALL SELECT 'biosample', 'sample_type', sample_type FROM biosample
)
WHERE value_to_check IS NOT NULL
  AND NOT regexp_full_match(value_to_check, '[A-Za-z][A-Za-z0-9+.\-]*:[^ \t\n\x0B\f\r]+')
