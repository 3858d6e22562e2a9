-- uses: parsed_documents
SELECT doc_id AS event_id, kind, base_entity_id, event_date, provider_id, location_id, date_created
FROM parsed_documents
WHERE kind IS NOT NULL
