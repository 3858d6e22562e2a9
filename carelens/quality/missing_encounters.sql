-- The forms that can become encounters, with their `json`.
-- uses: attributed_documents, newest_clients, readable_texts
WITH newest AS (
    SELECT * FROM attributed_documents ANTI JOIN encounters USING (uuid)
    WHERE type = 'Event' AND uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY recency DESC) = 1
),
patients AS (
    SELECT base_entity_id, max(person_id) AS patient_id
    FROM newest_clients JOIN persons ON persons.uuid = (json ->> '$.identifiers.MRS_UUID') GROUP BY ALL
),
types (kind, encounter_type) AS (
    VALUES ('birth', 1), ('growth', 2), ('vaccination', 4), ('service', 5), ('death', 6), ('aefi', 7)
)
SELECT uuid, encounter_type, patient_id, moment AS encounter_datetime, facility_id AS location_id, staff.provider_id,
    json
FROM newest JOIN types USING (kind) JOIN patients USING (base_entity_id)
JOIN readable_texts ON text = event_date AND moment IS NOT NULL
LEFT JOIN staff USING (person_id)
