-- Subjects and samples under the policies of the studies in the release program.
WITH policies AS (
    SELECT s.access_policy_id FROM study s
    WHERE s.study_id IN (SELECT Study_study_id FROM study_program WHERE program = '${RELEASE_PROGRAM}')
      AND s.access_policy_id IS NOT NULL
)
SELECT 'subject' AS table_name, subject_id AS row_id, access_policy_id, study_id FROM subject
WHERE access_policy_id IN (SELECT access_policy_id FROM policies)
UNION ALL
SELECT 'biosample', sample_id, access_policy_id, study_id FROM biosample
WHERE access_policy_id IN (SELECT access_policy_id FROM policies)
