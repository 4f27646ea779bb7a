-- Every record of both sections of every document, with its position.
SELECT 'access_content' AS section, d.name AS doc_name, CAST(i AS INTEGER) AS position,
       d.access_content[i + 1].source_table AS source_table, d.access_content[i + 1].fields AS fields
FROM fixture_document d, range(coalesce(len(d.access_content), 0)) t(i)
UNION ALL
SELECT 'resource_content', d.name, CAST(i AS INTEGER),
       d.resource_content[i + 1].source_table, d.resource_content[i + 1].fields
FROM fixture_document d, range(coalesce(len(d.resource_content), 0)) t(i)
