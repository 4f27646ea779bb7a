-- Each study with its distinct programs and external ids, sorted.
WITH ids AS (SELECT DISTINCT study_id FROM study WHERE study_id IS NOT NULL),
progs AS (SELECT Study_study_id AS study_id, list_sort(list_distinct(list(program))) AS programs FROM study_program GROUP BY 1),
exts AS (SELECT Study_study_id AS study_id, list_sort(list_distinct(list(external_id))) AS external_ids FROM study_external_id GROUP BY 1)
SELECT i.study_id, coalesce(p.programs, []) AS programs, coalesce(e.external_ids, []) AS external_ids
FROM ids i LEFT JOIN progs p ON p.study_id = i.study_id LEFT JOIN exts e ON e.study_id = i.study_id
