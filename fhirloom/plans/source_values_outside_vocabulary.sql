-- Non-NULL values outside each column's declared vocabulary, with counts.
SELECT 'study_program' AS table_name, 'program' AS "column", program AS value, count(*) AS n
FROM study_program WHERE program IS NOT NULL AND program NOT IN ('include', 'kf', 'other') GROUP BY program
UNION ALL SELECT 'subject', 'subject_type', subject_type, count(*) FROM subject
WHERE subject_type IS NOT NULL
  AND subject_type NOT IN ('participant', 'non_participant', 'cell_line', 'animal_model', 'group', 'other')
GROUP BY subject_type
UNION ALL SELECT 'biosample', 'availablity_status', availablity_status, count(*) FROM biosample
WHERE availablity_status IS NOT NULL AND availablity_status NOT IN ('available', 'unavailable')
GROUP BY availablity_status
