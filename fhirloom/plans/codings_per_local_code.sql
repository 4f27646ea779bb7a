-- All codings of each local code, sorted NULLs last.
SELECT local_code,
       list({'system': code_system, 'code': code, 'display': display}
            ORDER BY code_system NULLS LAST, code NULLS LAST, display NULLS LAST) AS codings
FROM harmony GROUP BY local_code
