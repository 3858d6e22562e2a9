-- uses: repeated_weighings
SELECT DISTINCT array_to_string(ids, ',') AS encounter_ids, patient_id, location_id, encounter_datetime,
    len(ids) AS encounter_count
FROM repeated_weighings
