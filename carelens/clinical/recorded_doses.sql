-- Every dose-number member that makes a dose, with its vaccine obs's encounter.
-- uses: scheduled_doses
SELECT e.*, e.encounter_datetime::DATE AS day, s.vaccine, s.number, s.dose
FROM obs parent
JOIN obs member ON member.obs_group_id = parent.obs_id AND member.concept_id = 1418
JOIN scheduled_doses s ON s.concept_id = parent.concept_id AND s.number = member.value_numeric
JOIN encounters e ON e.encounter_id = parent.encounter_id
