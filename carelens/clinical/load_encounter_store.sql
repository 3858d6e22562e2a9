-- A store after its first delivery.
WITH recorded AS (
    SELECT encounter_id, count(*) AS obs_count, list_sort(list(DISTINCT concept_id)) AS concepts
    FROM obs WHERE encounter_id IS NOT NULL GROUP BY ALL
)
SELECT encounter_id, encounter_type, patient_id, voided, if(uuid IS NULL, NULL, 1) AS delivery,
    coalesce(obs_count, 0) AS obs_count, coalesce(concepts, []) AS concepts
FROM encounters FULL JOIN recorded USING (encounter_id)
