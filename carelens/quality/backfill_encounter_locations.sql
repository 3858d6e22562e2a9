-- uses: home_locations
WITH candidates AS (
    SELECT encounter_id, location_id AS own,
        (SELECT arg_max(location_id, encounter_id) FROM encounters o WHERE o.provider_id = e.provider_id) AS provider,
        (SELECT arg_max(location_id, encounter_id) FROM encounters o WHERE o.patient_id = e.patient_id) AS patient,
        (SELECT location_id FROM home_locations WHERE person_id = e.patient_id) AS address
    FROM encounters e
)
SELECT encounter_id, coalesce(own, provider, patient, address) AS location_id,
    CASE
        WHEN own IS NOT NULL THEN 'own'
        WHEN provider IS NOT NULL THEN 'provider'
        WHEN patient IS NOT NULL THEN 'patient'
        WHEN address IS NOT NULL THEN 'address'
    END AS filled_from
FROM candidates
