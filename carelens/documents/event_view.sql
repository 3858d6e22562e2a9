-- uses: parsed_documents
SELECT doc_id AS event_id, json ->> 'serverVersion' AS server_version,
    json ->> 'formSubmissionId' AS form_submission_id,
    base_entity_id, event_date, event_type, provider_id, location_id, date_created, uuid
FROM parsed_documents
WHERE type = 'Event'
