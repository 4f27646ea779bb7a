-- ResearchStudy staging rows with the three derived system URIs.
SELECT study_id AS id, study_id,
       '${GLOBAL_ID_PREFIX}/' || study_id AS study_id_system,
       '${SYSTEM_PREFIX}/' || study_short_name AS study_short_name_system,
       '${SYSTEM_PREFIX}/' || study_code || '/researchstudy' AS study_code_system,
       study_short_name AS short_name, study_code, access_policy_id, study_title AS title,
       parent_study AS part_of, acknowledgments, website, study_description AS description,
       citation_statement, 'completed' AS status, do_id,
       '${SOURCE_TAG}' AS _source_system, TIMESTAMP '${AS_OF}' AS meta_last_updated
FROM study
