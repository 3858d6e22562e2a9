-- The change log of replaying, voiding and attaching photos. A replayed weighing can make a stored one a duplicate.
-- uses: missing_encounters, replay_missing_events, event_view, upsert_photo_attributes
WITH weighings AS (
    SELECT encounter_id::VARCHAR AS member, patient_id, e.location_id, encounter_datetime, concept_id
    FROM encounters e JOIN obs USING (encounter_id) WHERE encounter_type = 2
    UNION SELECT 'replayed ' || uuid, patient_id, location_id, encounter_datetime, concept_id
    FROM replay_missing_events WHERE encounter_type = 2
),
repeated AS (
    SELECT member FROM weighings
    QUALIFY count(*) OVER (PARTITION BY patient_id, location_id, encounter_datetime, concept_id) > 1
),
photos AS (
    SELECT person_id, outcome, value, list_filter(attributes, lambda a: a.attribute_type = 29)[-1].value AS old_value
    FROM upsert_photo_attributes JOIN persons USING (person_id) WHERE outcome <> 'kept'
)
SELECT 'replay' AS job, uuid AS row_key, 'inserted' AS action, patient_id AS person_id, NULL::VARCHAR AS old_value,
    encounter_type::VARCHAR AS new_value
FROM missing_encounters
UNION ALL
SELECT 'void', encounter_id::VARCHAR, 'updated', patient_id, void_reason, 'Duplicate Encounter'
FROM encounters ANTI JOIN event_view USING (uuid)
WHERE encounter_id::VARCHAR IN (SELECT member FROM repeated)
    AND (voided, voided_by, date_voided, void_reason)
        IS DISTINCT FROM (1, 1, TIMESTAMP '2019-07-01', 'Duplicate Encounter')
UNION ALL
SELECT 'photo', person_id::VARCHAR, outcome, person_id, old_value, value FROM photos
WHERE value IS DISTINCT FROM old_value
