-- Changes failing an in-row rule of the policy table, with sorted reasons.
SELECT change_id, access_policy_id, reasons FROM (
    SELECT change_id, access_policy_id,
           list_sort(list_distinct(list_filter([
               CASE WHEN access_policy_id IS NULL THEN 'null:access_policy_id' END,
               CASE WHEN data_use_permission IS NULL THEN 'null:data_use_permission' END,
               CASE WHEN data_use_accession IS NOT NULL AND NOT regexp_full_match(data_use_accession,
                    '[A-Za-z][A-Za-z0-9+.\-]*:[^ \t\n\x0B\f\r]+') THEN 'curie:data_use_accession' END,
               CASE WHEN website IS NOT NULL AND NOT regexp_full_match(website,
                    '[A-Za-z][A-Za-z0-9+.\-]*:[^ \t\n\x0B\f\r]+') THEN 'uri:website' END
           ], lambda x: x IS NOT NULL))) AS reasons
    FROM policy_change
) WHERE len(reasons) > 0
