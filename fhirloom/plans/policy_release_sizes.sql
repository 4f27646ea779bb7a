-- Per policy id: existence, distinct studies, subject rows and sample rows under it.
WITH ids AS (
    SELECT access_policy_id FROM access_policy WHERE access_policy_id IS NOT NULL
    UNION SELECT access_policy_id FROM study WHERE access_policy_id IS NOT NULL
    UNION SELECT access_policy_id FROM subject WHERE access_policy_id IS NOT NULL
    UNION SELECT access_policy_id FROM biosample WHERE access_policy_id IS NOT NULL
)
SELECT i.access_policy_id,
       i.access_policy_id IN (SELECT access_policy_id FROM access_policy WHERE access_policy_id IS NOT NULL) AS policy_exists,
       (SELECT count(DISTINCT study_id) FROM study s WHERE s.access_policy_id = i.access_policy_id) AS studies,
       (SELECT count(*) FROM subject s WHERE s.access_policy_id = i.access_policy_id) AS subjects,
       (SELECT count(*) FROM biosample b WHERE b.access_policy_id = i.access_policy_id) AS samples
FROM ids i
