SELECT *, 1 AS changed_by, TIMESTAMP '2019-07-01' AS date_changed FROM concept_names
