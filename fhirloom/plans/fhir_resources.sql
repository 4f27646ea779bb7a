-- The resource table: every Consent and every ResearchStudy row.
SELECT * FROM ${SQL_consent_resources}
UNION ALL
SELECT * FROM ${SQL_research_study_resources}
