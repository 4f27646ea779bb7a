-- Consent rows of the incrementally refreshed resource table.
SELECT * FROM ${SQL_incremental_resources} WHERE resource_type = 'Consent'
