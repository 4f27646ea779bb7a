-- One sorted identifier list per study id of the candidates.
SELECT study_id,
       list({'system': system, 'value': value} ORDER BY system NULLS LAST, value NULLS LAST) AS identifiers
FROM ${SQL_study_identifier_candidates}
GROUP BY study_id
