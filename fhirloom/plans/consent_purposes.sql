-- Each policy row's purpose: codings of permission, then modifier, then disease limitation.
WITH codings AS (
    SELECT local_code,
           list({'system': code_system, 'code': code, 'display': display}
                ORDER BY code_system NULLS LAST, code NULLS LAST, display NULLS LAST) AS codings
    FROM harmony GROUP BY local_code
)
SELECT p.access_policy_id,
       list_concat(coalesce(c1.codings, []), coalesce(c2.codings, []), coalesce(c3.codings, [])) AS purpose
FROM access_policy p
LEFT JOIN codings c1 ON c1.local_code = p.data_use_permission
LEFT JOIN codings c2 ON c2.local_code = p.data_use_modifier
LEFT JOIN codings c3 ON c3.local_code = p.disease_limitation
