-- Each document alone as a line, with its resource type.
SELECT resource_type, resource AS line FROM ${SQL_fhir_resources}
