-- Key columns of the resource table, without the document.
SELECT id, resource_type, access_policy_id FROM ${SQL_fhir_resources}
