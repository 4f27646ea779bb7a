-- Policies held by more than one distinct study.
SELECT s.access_policy_id, count(DISTINCT s.study_id) AS studies,
       s.access_policy_id IN (SELECT access_policy_id FROM access_policy WHERE access_policy_id IS NOT NULL) AS policy_exists
FROM study s WHERE s.access_policy_id IS NOT NULL
GROUP BY s.access_policy_id HAVING count(DISTINCT s.study_id) > 1
