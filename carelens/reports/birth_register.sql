-- uses: client_view, attributed_documents, newest_birth_answers, readable_texts, admin_areas, english_names
WITH chosen AS (
    SELECT c.*, form.facility_id, form.provider, form.worker_name
    FROM client_view c
    JOIN attributed_documents own ON own.doc_id = c.client_id
    JOIN attributed_documents form ON form.base_entity_id = c.base_entity_id AND form.kind = 'birth'
    WHERE form.login <> 'biddemo'
    QUALIFY row_number() OVER (PARTITION BY c.zeir_id ORDER BY form.recency DESC, own.recency DESC) = 1
),
answers AS (
    SELECT *, coalesce((SELECT arg_max(name, location_id) FROM locations WHERE uuid = facility), facility) AS birthplace
    FROM newest_birth_answers
)
SELECT zeir_id, gender, born.day AS date_of_birth, seen.day AS date_first_seen,
    created.moment AS timestamp_of_registration,
    facility_id, facility_name, district_name AS district, province_name AS province,
    provider AS provider_id, coalesce(worker_name, ' ') AS provider_name, best_name AS place_of_birth,
    if(birthplace = 'Other', other_facility, regexp_replace(birthplace, '^(so|we) ', '')) AS facility_of_birth,
    residential_address AS residential_area
FROM chosen
LEFT JOIN answers USING (base_entity_id)
LEFT JOIN readable_texts born ON born.text = birth_date
LEFT JOIN readable_texts seen ON seen.text = first_contact
LEFT JOIN readable_texts created ON created.text = date_created
LEFT JOIN admin_areas area ON area.location_id = facility_id AND area.rule = 'zone_first'
LEFT JOIN english_names ON concept_id = place_concept
