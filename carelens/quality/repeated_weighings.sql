-- The groups of two or more growth encounters that record one concept for the same child, place and time.
SELECT e.patient_id, e.location_id, e.encounter_datetime, o.concept_id, list_sort(list(DISTINCT encounter_id)) AS ids
FROM encounters e JOIN obs o USING (encounter_id)
WHERE e.encounter_type = 2
GROUP BY ALL
HAVING len(ids) >= 2
