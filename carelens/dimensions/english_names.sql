-- Per concept, its preferred English name and its fully specified one.
SELECT concept_id,
    arg_max(name, concept_name_id) FILTER (concept_name_type = 'FULLY_SPECIFIED') AS full_name,
    coalesce(full_name, arg_max(name, concept_name_id)) AS best_name
FROM concept_names
WHERE locale = 'en'
GROUP BY concept_id
