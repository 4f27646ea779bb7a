-- Present descriptions and websites of policies as extension rows.
SELECT access_policy_id AS resource_id, '${DESCRIPTION_URL}' AS url,
       access_description AS value_markdown, CAST(NULL AS VARCHAR) AS value_url
FROM access_policy WHERE access_description IS NOT NULL
UNION ALL
SELECT access_policy_id, '${WEBSITE_URL}', NULL, website FROM access_policy WHERE website IS NOT NULL
