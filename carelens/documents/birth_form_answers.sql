-- uses: parsed_documents, newest_birth_answers, readable_texts
SELECT base_entity_id, birth_events, contact.day AS first_contact, weight.number AS birth_weight, place_concept,
    if(facility = 'Other', other_facility, facility) AS birth_facility, home_facility, hiv AS hiv_exposed
FROM (
    SELECT base_entity_id, count(*) AS birth_events FROM parsed_documents
    WHERE kind = 'birth' AND base_entity_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN newest_birth_answers a USING (base_entity_id)
LEFT JOIN readable_texts contact ON contact.text = a.first_contact
LEFT JOIN readable_texts weight ON weight.text = a.birth_weight
