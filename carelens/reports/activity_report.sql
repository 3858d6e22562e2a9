-- uses: described_persons, vaccine_doses, previous_weight, providers
WITH eligible AS (
    SELECT e.*, e.encounter_datetime AS moment, p.zeir_id, p.gender, p.birthdate, p.cards[-1].value AS card,
        l.name AS location_name, outside,
        date_diff('month', p.birthdate, DATE '2019-06-30') - (day(p.birthdate) > 30)::INTEGER AS age,
        lower(p.gender) IN ('male', 'm', '1') AS is_boy, lower(p.gender) IN ('female', 'f', '2') AS is_girl
    FROM encounters e
    JOIN described_persons p ON p.person_id = e.patient_id AND p.is_child AND len(p.cards) > 0
    JOIN locations l USING (location_id)
    JOIN (SELECT encounter_id, max(value_boolean) FILTER (concept_id = 160636) AS outside FROM obs GROUP BY ALL)
        USING (encounter_id)
    WHERE e.voided = 0
),
registrations AS (SELECT * FROM eligible WHERE encounter_type = 1),
anchors AS (
    SELECT * FROM registrations
    UNION ALL
    SELECT * FROM eligible v
    WHERE encounter_type = 4
        AND EXISTS (SELECT 1 FROM registrations r WHERE r.patient_id = v.patient_id AND r.moment <> v.moment)
    QUALIFY row_number() OVER (PARTITION BY patient_id, moment ORDER BY encounter_id DESC) = 1
),
visits AS (
    SELECT * FROM anchors
    UNION ALL SELECT * FROM eligible ANTI JOIN anchors USING (patient_id, moment) WHERE encounter_type = 2
),
signs (patient_id, moment, sign) AS (
    SELECT person_id, date_given, if(vaccine = 'bcg', 'bcg', dose) FROM vaccine_doses
    UNION SELECT patient_id, encounter_datetime, 'no_gain' FROM previous_weight WHERE no_gain = 1
    UNION
    SELECT patient_id, encounter_datetime, 'weighed' FROM encounters JOIN obs USING (encounter_id)
    WHERE voided = 0 AND concept_id = 5089 AND value_numeric IS NOT NULL
),
flagged AS (SELECT patient_id, moment, map(list(sign), list(1)) AS flags FROM signs WHERE sign IS NOT NULL GROUP BY ALL)
SELECT encounter_id, zeir_id, patient_id, gender, birthdate, location_id, location_name, moment AS encounter_date,
    providers.provider_id, provider_name, card AS child_register_card_no,
    if(is_boy AND age < 12, 1, NULL) AS lt_12_months_male,
    if(is_girl AND age < 12, 1, NULL) AS lt_12_months_female,
    if(is_boy AND age BETWEEN 12 AND 59, 1, NULL) AS btwn_12_59_months_male,
    if(is_girl AND age BETWEEN 12 AND 59, 1, NULL) AS btwn_12_59_months_female,
    outside AS from_outside_catchment_area,
    if(age < 24, flags['weighed'], NULL) AS weighed_0_23_months,
    if(age BETWEEN 24 AND 59, flags['weighed'], NULL) AS weighed_24_59_months,
    if(age < 24, flags['no_gain'], NULL) AS no_weight_gain_0_23_months,
    if(age BETWEEN 24 AND 59, flags['no_gain'], NULL) AS no_weight_gain_24_59_months,
    flags['bcg'] AS bcg_dose_lt_1yr,
    flags['opv_0'] AS opv_dose_0, flags['opv_1'] AS opv_dose_1, flags['opv_2'] AS opv_dose_2,
    flags['opv_3'] AS opv_dose_3, flags['opv_4'] AS opv_dose_4,
    flags['penta_1'] AS pentavalent_dose_1, flags['penta_2'] AS pentavalent_dose_2,
    flags['penta_3'] AS pentavalent_dose_3,
    flags['pcv_1'] AS pcv_dose_1, flags['pcv_2'] AS pcv_dose_2, flags['pcv_3'] AS pcv_dose_3,
    flags['rota_1'] AS rv_dose_1, flags['rota_2'] AS rv_dose_2,
    flags['measles_1'] AS measles_mr_dose_1, NULL::INTEGER AS immunised_fully, flags['measles_2'] AS measles_mr_dose_2
FROM visits
LEFT JOIN flagged USING (patient_id, moment)
LEFT JOIN providers ON providers.provider_id = visits.provider_id
