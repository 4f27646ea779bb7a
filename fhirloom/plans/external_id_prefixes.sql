-- External ids of studies and subjects with their normalized CURIE prefix.
SELECT class, owner_id, external_id,
       CASE WHEN contains(external_id, ':') THEN trim(lower(split_part(external_id, ':', 1))) END AS prefix
FROM (
    SELECT 'study' AS class, Study_study_id AS owner_id, external_id FROM study_external_id
    UNION ALL
    SELECT 'subject', Subject_subject_id, external_id FROM subject_external_id
)
