-- uses: location_ancestors
SELECT ancestor_id AS location_id, count(DISTINCT a.location_id) AS places,
    count(encounter_id) FILTER (distance = 0) AS own_encounters, count(encounter_id) AS encounters,
    count(DISTINCT patient_id) AS patients
FROM location_ancestors a
LEFT JOIN encounters e ON e.location_id = a.location_id AND e.voided = 0
GROUP BY ancestor_id
