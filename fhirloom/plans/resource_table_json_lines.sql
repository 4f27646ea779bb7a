-- The resource table as JSON Lines, the document nested.
SELECT 'fhir_resource' AS table_name,
       CAST(to_json({'id': id, 'resource_type': resource_type, 'access_policy_id': access_policy_id,
                     'resource': CAST(resource AS JSON)}) AS VARCHAR) AS line
FROM ${SQL_fhir_resources}
