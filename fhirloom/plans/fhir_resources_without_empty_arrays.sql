-- The resource table with every empty array left out of the documents.
SELECT * FROM ${SQL_consent_resources_without_empty_arrays}
UNION ALL
SELECT * FROM ${SQL_research_study_resources_without_empty_arrays}
