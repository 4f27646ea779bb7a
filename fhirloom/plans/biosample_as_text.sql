-- biosample with every column cast to text.
SELECT CAST(sample_id AS VARCHAR) AS sample_id,
       CAST(biospecimen_collection_id AS VARCHAR) AS biospecimen_collection_id,
       CAST(parent_sample_id AS VARCHAR) AS parent_sample_id,
       CAST(sample_type AS VARCHAR) AS sample_type,
       CAST(availablity_status AS VARCHAR) AS availablity_status,
       CAST(quantity_number AS VARCHAR) AS quantity_number,
       CAST(quantity_unit AS VARCHAR) AS quantity_unit,
       CAST(access_policy_id AS VARCHAR) AS access_policy_id,
       CAST(study_id AS VARCHAR) AS study_id
FROM biosample
