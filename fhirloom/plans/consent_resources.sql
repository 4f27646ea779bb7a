-- Consent documents, one per access_policy row.
WITH codings AS (
    SELECT local_code,
           list({'system': code_system, 'code': code, 'display': display}
                ORDER BY code_system NULLS LAST, code NULLS LAST, display NULLS LAST) AS codings
    FROM harmony
    GROUP BY local_code
),
ext AS (
    SELECT access_policy_id AS id, '${DESCRIPTION_URL}' AS url,
           access_description AS vm, CAST(NULL AS VARCHAR) AS vu
    FROM access_policy WHERE access_description IS NOT NULL
    UNION ALL
    SELECT access_policy_id, '${WEBSITE_URL}', NULL, website
    FROM access_policy WHERE website IS NOT NULL
),
pooled AS (
    SELECT id, list({'url': url, 'valueMarkdown': vm, 'valueUrl': vu}
                    ORDER BY url, vm NULLS LAST, vu NULLS LAST) AS extension
    FROM ext
    GROUP BY id
)
SELECT p.access_policy_id AS id,
       'Consent' AS resource_type,
       p.access_policy_id AS access_policy_id,
       CAST(json_strip_nulls(to_json({
           'resourceType': 'Consent',
           'id': p.access_policy_id,
           'meta': {'lastUpdated': '${LAST_UPDATED}', 'profile': ['${CONSENT_PROFILE}']},
           'status': 'active',
           'scope': {'coding': [{'system': 'http://hl7.org/fhir/ValueSet/consent-scope',
                                 'code': 'research', 'display': 'Research'}]},
           'category': [{'coding': [{'system': 'http://terminology.hl7.org/CodeSystem/consentcategorycodes',
                                     'code': 'research', 'display': 'Research Information Access'}]}],
           'provision': {'type': 'permit',
                         'purpose': list_concat(coalesce(c1.codings, []), coalesce(c2.codings, []),
                                                coalesce(c3.codings, []))},
           'extension': coalesce(x.extension, [])
       })) AS VARCHAR) AS resource
FROM access_policy p
LEFT JOIN codings c1 ON c1.local_code = p.data_use_permission
LEFT JOIN codings c2 ON c2.local_code = p.data_use_modifier
LEFT JOIN codings c3 ON c3.local_code = p.disease_limitation
LEFT JOIN pooled x ON x.id = p.access_policy_id
