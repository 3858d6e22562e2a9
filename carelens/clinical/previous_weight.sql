WITH weights AS (SELECT * FROM obs WHERE concept_id = 5089)
SELECT e.encounter_id, e.patient_id, e.encounter_datetime, own.value_numeric AS weight,
    earlier.value_numeric AS previous_weight, CASE WHEN own.value_numeric <= earlier.value_numeric THEN 1 END AS no_gain
FROM encounters e
JOIN weights own ON own.encounter_id = e.encounter_id
LEFT JOIN weights earlier ON earlier.person_id = e.patient_id AND earlier.obs_datetime < e.encounter_datetime
WHERE e.voided = 0 AND e.encounter_type = 2
QUALIFY row_number() OVER (
    PARTITION BY e.encounter_id ORDER BY own.obs_id DESC, earlier.encounter_id DESC NULLS LAST, earlier.obs_id DESC
) = 1
