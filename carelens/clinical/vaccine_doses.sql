-- uses: scheduled_doses
WITH members AS (
    SELECT * FROM obs
    QUALIFY row_number() OVER (PARTITION BY obs_group_id, person_id, concept_id ORDER BY obs_id DESC) = 1
)
SELECT o.obs_id, o.encounter_id, o.person_id, v.vaccine,
    dated.value_datetime AS date_given, numbered.value_numeric AS dose_number, s.dose
FROM obs o
JOIN (SELECT DISTINCT concept_id, vaccine FROM scheduled_doses) v USING (concept_id)
JOIN encounters e ON e.encounter_id = o.encounter_id AND e.voided = 0 AND e.encounter_type = 4
LEFT JOIN members dated ON dated.obs_group_id = o.obs_id AND dated.person_id = o.person_id AND dated.concept_id = 1410
LEFT JOIN members numbered
    ON numbered.obs_group_id = o.obs_id AND numbered.person_id = o.person_id AND numbered.concept_id = 1418
LEFT JOIN scheduled_doses s ON s.vaccine = v.vaccine AND s.number = numbered.value_numeric
