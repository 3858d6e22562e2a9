-- uses: vaccine_doses
SELECT obs_id, encounter_id, encounter_datetime, date_given,
    CASE WHEN date_given IS NULL THEN 'missing' WHEN date_given::DATE = encounter_datetime::DATE THEN 'time_only'
        ELSE 'other_day' END AS mismatch,
    (encounter_datetime::DATE - date_given::DATE)::INTEGER AS days_apart,
    EXISTS (
        SELECT 1 FROM encounters o
        WHERE o.voided = 0 AND o.encounter_type IN (1, 2, 4)
            AND o.patient_id = d.person_id AND o.encounter_datetime = d.date_given
    ) AS matches_other_visit
FROM vaccine_doses d JOIN encounters USING (encounter_id)
WHERE date_given IS DISTINCT FROM encounter_datetime
