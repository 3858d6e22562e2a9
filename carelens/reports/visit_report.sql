-- uses: care_given, readable_texts, attributed_documents, newest_clients, newest_birth_answers, admin_areas
WITH lines AS (
    SELECT DISTINCT t.day AS encounter_date, child.zeir_id, child.gender, child.born_on AS date_of_birth,
        mother.m_zeir_id AS mother_id, birth.hiv AS child_hiv_expo, facility_name, district_name, province_name,
        provider, coalesce(worker_name, provider) AS provider_name, care, child_weight, z_score
    FROM care_given
    JOIN attributed_documents d USING (doc_id)
    JOIN newest_clients child ON child.base_entity_id = d.base_entity_id
    LEFT JOIN newest_clients mother ON mother.base_entity_id = child.mother
    LEFT JOIN newest_birth_answers birth ON birth.base_entity_id = d.base_entity_id
    LEFT JOIN readable_texts t ON t.text = d.event_date
    LEFT JOIN admin_areas area ON area.location_id = d.facility_id AND area.rule = 'facility_first'
    WHERE child.zeir_id IS NOT NULL AND provider IS DISTINCT FROM '2'
),
flagged AS (SELECT *, map([care], [1]) AS flags FROM lines)
SELECT
    row_number() OVER (
        ORDER BY encounter_date, zeir_id, provider, care, child_weight, z_score, gender, date_of_birth, mother_id,
            child_hiv_expo, facility_name, district_name, province_name, provider_name
    ) AS encounter_id,
    encounter_date, zeir_id, gender, date_of_birth, mother_id, child_hiv_expo,
    facility_name, district_name, province_name, provider_name,
    dense_rank() OVER (ORDER BY encounter_date, zeir_id, provider) AS visit_id,
    flags['child_weighed'] AS child_weighed, child_weight, z_score,
    flags['bcg_1'] AS bcg_1, flags['opv_0'] AS opv_0,
    flags['opv_1'] AS opv_1, flags['pcv_1'] AS pcv_1, flags['penta_1'] AS pentavalent_1, flags['rota_1'] AS rota_1,
    flags['opv_2'] AS opv_2, flags['pcv_2'] AS pcv_2, flags['penta_2'] AS pentavalent_2, flags['rota_2'] AS rota_2,
    flags['opv_3'] AS opv_3, flags['pcv_3'] AS pcv_3, flags['penta_3'] AS pentavalent_3,
    flags['measles_1'] AS measles_1, flags['mr_1'] AS mr_1, flags['opv_4'] AS opv_4,
    flags['measles_2'] AS measles_2, flags['mr_2'] AS mr_2, flags['bcg_2'] AS bcg_2,
    flags['vitamin_a'] AS vitamin_a, flags['mebendezol'] AS mebendezol, flags['itn'] AS itn
FROM flagged
