-- Child rows whose non-NULL foreign key names no parent row.
SELECT 'study' AS table_name, 'parent_study' AS "column", c.study_id AS child_id, c.parent_study AS value
FROM study c WHERE c.parent_study IS NOT NULL AND NOT EXISTS (SELECT 1 FROM study p WHERE p.study_id = c.parent_study)
UNION ALL SELECT 'study', 'access_policy_id', c.study_id, c.access_policy_id FROM study c
WHERE c.access_policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM access_policy p WHERE p.access_policy_id = c.access_policy_id)
UNION ALL SELECT 'study_external_id', 'Study_study_id', c.Study_study_id, c.Study_study_id FROM study_external_id c
WHERE c.Study_study_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM study p WHERE p.study_id = c.Study_study_id)
UNION ALL SELECT 'study_program', 'Study_study_id', c.Study_study_id, c.Study_study_id FROM study_program c
WHERE c.Study_study_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM study p WHERE p.study_id = c.Study_study_id)
UNION ALL SELECT 'subject', 'access_policy_id', c.subject_id, c.access_policy_id FROM subject c
WHERE c.access_policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM access_policy p WHERE p.access_policy_id = c.access_policy_id)
UNION ALL SELECT 'subject', 'study_id', c.subject_id, c.study_id FROM subject c
WHERE c.study_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM study p WHERE p.study_id = c.study_id)
UNION ALL SELECT 'subject_external_id', 'Subject_subject_id', c.Subject_subject_id, c.Subject_subject_id FROM subject_external_id c
WHERE c.Subject_subject_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subject p WHERE p.subject_id = c.Subject_subject_id)
UNION ALL SELECT 'biosample', 'parent_sample_id', c.sample_id, c.parent_sample_id FROM biosample c
WHERE c.parent_sample_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM biosample p WHERE p.sample_id = c.parent_sample_id)
UNION ALL SELECT 'biosample', 'access_policy_id', c.sample_id, c.access_policy_id FROM biosample c
WHERE c.access_policy_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM access_policy p WHERE p.access_policy_id = c.access_policy_id)
UNION ALL SELECT 'biosample', 'study_id', c.sample_id, c.study_id FROM biosample c
WHERE c.study_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM study p WHERE p.study_id = c.study_id)
