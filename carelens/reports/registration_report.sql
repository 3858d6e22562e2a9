-- uses: described_persons, home_locations, admin_areas, providers, english_names
WITH answers AS (
    SELECT * FROM obs QUALIFY row_number() OVER (PARTITION BY person_id, concept_id ORDER BY obs_id DESC) = 1
),
children AS (
    SELECT p.*, seen.value_datetime AS first_seen, seen.date_created AS registered, e.provider_id,
        coalesce(
            seen.location_id,
            (SELECT arg_max(location_id, encounter_id) FROM encounters WHERE patient_id = p.person_id),
            (SELECT location_id FROM home_locations WHERE person_id = p.person_id)
        ) AS facility_id,
        (SELECT value_coded FROM answers WHERE person_id = p.person_id AND concept_id = 1572) AS place_code,
        (SELECT value_coded FROM answers WHERE person_id = p.person_id AND concept_id = 1396) AS hiv_code,
        (SELECT value_text FROM answers WHERE person_id = p.person_id AND concept_id = 160632) AS other_facility,
        coalesce(
            (
                SELECT regexp_replace(arg_max(name, location_id), '(?i)^so ', '')
                FROM locations WHERE uuid = born.value_text
            ),
            born.value_text
        ) AS birthplace
    FROM described_persons p
    LEFT JOIN answers seen ON seen.person_id = p.person_id AND seen.concept_id = 163260
    LEFT JOIN answers born ON born.person_id = p.person_id AND born.concept_id = 163531
    LEFT JOIN encounters e ON e.encounter_id = seen.encounter_id
    WHERE p.is_child AND e.provider_id IS DISTINCT FROM 1
)
SELECT person_id, zeir_id, c.last_name.given_name AS first_name, c.last_name.family_name AS last_name, gender,
    birthdate AS dob, if(year(first_seen) < 100, NULL, first_seen) AS date_first_seen,
    registered AS timestamp_of_registration, facility_id, district_name AS district, province_name AS province,
    facility_name, provider_id, provider_name, place.best_name AS place_of_birth,
    if(lower(birthplace) = 'other', other_facility, birthplace) AS health_facility,
    if(lower(last_address.address3) = 'other', last_address.address5, last_address.address3) AS residential_area,
    hiv.full_name AS hiv_exposure
FROM children c
LEFT JOIN providers USING (provider_id)
LEFT JOIN admin_areas area ON area.location_id = facility_id AND area.rule = 'tagged_only'
LEFT JOIN english_names place ON place.concept_id = place_code
LEFT JOIN english_names hiv ON hiv.concept_id = hiv_code
