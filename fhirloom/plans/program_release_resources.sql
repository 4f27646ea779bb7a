-- Resource rows under the policies of the studies in the release program.
SELECT r.* FROM ${SQL_fhir_resources} r
WHERE r.access_policy_id IN (
    SELECT s.access_policy_id FROM study s
    WHERE s.study_id IN (SELECT Study_study_id FROM study_program WHERE program = '${RELEASE_PROGRAM}')
      AND s.access_policy_id IS NOT NULL
)
