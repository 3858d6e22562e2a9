-- uses: described_persons, recorded_doses, admin_areas, providers, english_names
WITH measures AS (
    SELECT encounter_id,
        arg_max_null(value_numeric, obs_id) FILTER (concept_id = 5089) AS child_weight,
        arg_max_null(value_numeric, obs_id) FILTER (concept_id = 162584) AS z_score,
        max(1) FILTER (concept_id = 161534 AND value_coded = 1065) AS vitamin_a,
        max(1) FILTER (concept_id = 159922 AND value_coded = 1065) AS mebendezol
    FROM obs GROUP BY encounter_id
),
doses AS (
    SELECT encounter_id, map(list(dose), list(1)) AS flags
    FROM (SELECT DISTINCT encounter_id, dose FROM recorded_doses) GROUP BY encounter_id
),
exposure AS (SELECT person_id, arg_max_null(value_coded, obs_id) AS code FROM obs WHERE concept_id = 1396 GROUP BY ALL),
held AS (SELECT DISTINCT entry.identifier FROM (SELECT unnest(identifiers) AS entry FROM persons)),
placed AS (
    SELECT *, coalesce(
        location_id, (SELECT arg_max(location_id, encounter_id) FROM encounters o WHERE o.provider_id = e.provider_id)
    ) AS fac_id
    FROM encounters e
    WHERE voided = 0 AND encounter_type NOT IN (1, 8) AND provider_id IS DISTINCT FROM 1
)
SELECT encounter_id, encounter_datetime AS encounter_date, p.person_id, zeir_id, gender, birthdate AS dob,
    held.identifier AS mother_id,
    CASE lower(full_name) WHEN 'positive' THEN 'YES' WHEN 'negative' THEN 'NO' END AS child_hiv_expo,
    fac_id, facility_name AS fac_name, district_id, district_name, province_id, province_name,
    provider_id, provider_name, if(child_weight IS NULL, NULL, 1) AS child_weighed, child_weight, z_score,
    flags['bcg_1'] AS bcg1, flags['opv_0'] AS opv0,
    flags['opv_1'] AS opv1, flags['pcv_1'] AS pcv1, flags['penta_1'] AS penta1, flags['rota_1'] AS rota1,
    flags['opv_2'] AS opv2, flags['pcv_2'] AS pcv2, flags['penta_2'] AS penta2, flags['rota_2'] AS rota2,
    flags['opv_3'] AS opv3, flags['pcv_3'] AS pcv3, flags['penta_3'] AS penta3,
    flags['measles_1'] AS measles1, flags['mr_1'] AS mr1, flags['opv_4'] AS opv4,
    flags['measles_2'] AS measles2, flags['mr_2'] AS mr2, flags['bcg_2'] AS bcg2, vitamin_a, mebendezol
FROM placed
JOIN described_persons p ON p.person_id = placed.patient_id
JOIN measures USING (encounter_id)
LEFT JOIN doses USING (encounter_id)
LEFT JOIN providers USING (provider_id)
LEFT JOIN held ON held.identifier = p.zeir_id || '_mother'
LEFT JOIN exposure ON exposure.person_id = p.person_id
LEFT JOIN english_names ON english_names.concept_id = exposure.code
LEFT JOIN admin_areas area ON area.location_id = fac_id AND area.rule = 'tagged_only'
WHERE flags IS NOT NULL OR coalesce(child_weight, z_score, vitamin_a, mebendezol) IS NOT NULL
