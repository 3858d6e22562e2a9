-- uses: described_persons, english_names
WITH links AS (SELECT person_id, unnest(relatives) AS link, generate_subscripts(relatives, 1) AS place FROM persons)
SELECT c.person_id,
    list_max([entry.identifier FOR entry IN c.register_ids IF entry.voided = 0]) AS zeir_id,
    c.active_name.given_name, c.active_name.middle_name, c.active_name.family_name, c.gender, c.birthdate,
    full_name AS birth_location, c.active_address.state_province AS province,
    c.active_address.county_district AS district, c.active_address.address3 AS residential_area,
    c.active_address.address2 AS residential_address, c.active_address.address1 AS physical_landmark,
    c.active_address.address4 AS health_facility, c.patient_created AS date_created,
    m.person_id AS m_person_id, m.last_name.given_name AS m_given_name, m.last_name.family_name AS m_family_name,
    m.birthdate AS m_birthdate, m.gender AS m_gender
FROM described_persons c
JOIN obs o ON o.person_id = c.person_id AND o.concept_id = 1572
JOIN english_names n ON n.concept_id = o.value_coded AND n.full_name IS NOT NULL
JOIN links ON links.person_id = c.person_id
JOIN described_persons m ON m.person_id = links.link.person_a AND m.last_name IS NOT NULL
WHERE c.voided = 0 AND c.patient_created IS NOT NULL AND c.active_name IS NOT NULL AND c.active_address IS NOT NULL
    AND len(list_filter(c.identifiers, lambda entry: entry.voided = 0)) > 0
QUALIFY row_number() OVER (PARTITION BY c.person_id ORDER BY o.obs_id DESC, links.place DESC) = 1
