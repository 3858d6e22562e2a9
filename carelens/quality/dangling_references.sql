-- uses: event_view, client_view
WITH refs (link, value, is_found) AS (
    SELECT 'event_client', base_entity_id, base_entity_id IN (SELECT base_entity_id FROM client_view) FROM event_view
    UNION ALL SELECT 'event_location', location_id, location_id IN (SELECT uuid FROM locations) FROM event_view
    UNION ALL SELECT 'event_user', provider_id, lower(provider_id) IN (SELECT lower(username) FROM staff)
    FROM event_view
    UNION ALL SELECT 'client_mother', mother, mother IN (SELECT base_entity_id FROM client_view) FROM client_view
    UNION ALL SELECT 'encounter_patient', patient_id, patient_id IN (SELECT person_id FROM persons) FROM encounters
    UNION ALL SELECT 'encounter_location', location_id, location_id IN (SELECT location_id FROM locations)
    FROM encounters
    UNION ALL SELECT 'encounter_provider', provider_id, provider_id IN (SELECT provider_id FROM staff) FROM encounters
    UNION ALL SELECT 'obs_encounter', encounter_id, encounter_id IN (SELECT encounter_id FROM encounters) FROM obs
    UNION ALL SELECT 'obs_group', obs_group_id, obs_group_id IN (SELECT obs_id FROM obs) FROM obs
    UNION ALL
    SELECT 'person_relative', entry.person_a, entry.person_a IN (SELECT person_id FROM persons)
    FROM (SELECT unnest(relatives) AS entry FROM persons)
    UNION ALL
    SELECT unnest([
        'event_client', 'event_location', 'event_user', 'client_mother', 'encounter_patient', 'encounter_location',
        'encounter_provider', 'obs_encounter', 'obs_group', 'person_relative'
    ]), NULL, NULL
)
SELECT link, count(value) AS refs, count(value) FILTER (is_found IS NOT TRUE) AS dangling,
    count(DISTINCT value) FILTER (is_found IS NOT TRUE) AS dangling_values
FROM refs
GROUP BY link
