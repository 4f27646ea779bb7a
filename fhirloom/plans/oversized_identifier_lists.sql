-- Studies with more than ${LIMIT} candidate identifiers.
SELECT study_id, count(*) AS identifiers FROM ${SQL_study_identifier_candidates}
GROUP BY study_id HAVING count(*) > ${LIMIT}
