-- Values longer than their column's declared maximum length, in characters.
SELECT 'study_program' AS table_name, 'program' AS "column", program AS value, CAST(length(program) AS INTEGER) AS length
FROM study_program WHERE length(program) > 7
UNION ALL SELECT 'subject', 'subject_type', subject_type, CAST(length(subject_type) AS INTEGER) FROM subject WHERE length(subject_type) > 15
UNION ALL SELECT 'biosample', 'availablity_status', availablity_status, CAST(length(availablity_status) AS INTEGER) FROM biosample
WHERE length(availablity_status) > 11
