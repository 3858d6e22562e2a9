-- uses: described_persons, given_doses, admin_areas
WITH followed AS (
    SELECT birthdate,
        coalesce((
            SELECT list(replace(dose, 'mr_', 'measles_')) FROM given_doses
            WHERE patient_id = person_id AND day - birthdate BETWEEN 0 AND 364
        ), []) AS doses,
        (
            SELECT location_id FROM encounters e
            WHERE patient_id = person_id AND e.voided = 0 AND location_id IS NOT NULL
            ORDER BY encounter_datetime, encounter_id LIMIT 1
        ) AS first_location
    FROM described_persons WHERE voided = 0 AND is_child AND birthdate <= DATE '2018-06-30'
)
SELECT if(district_name IS NULL, -1, district_id) AS district_id, year(birthdate)::INTEGER AS birth_year,
    count(*) AS children,
    count(*) FILTER (list_has_all(doses, [
        'bcg_1', 'opv_1', 'opv_2', 'opv_3', 'pcv_1', 'pcv_2', 'pcv_3', 'penta_1', 'penta_2', 'penta_3',
        'rota_1', 'rota_2', 'measles_1'
    ])) AS fully_immunised,
    count(*) FILTER (NOT list_has_any(doses, ['penta_1', 'penta_2', 'penta_3'])) AS zero_dose,
    fully_immunised / children AS full_coverage
FROM followed
LEFT JOIN admin_areas area ON area.location_id = first_location AND area.rule = 'zone_first'
GROUP BY 1, 2
