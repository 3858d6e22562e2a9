-- uses: merged_documents, form_kinds
SELECT doc_id AS event_id, answer_index, kind, base_entity_id,
    answer ->> 'formSubmissionField' AS form_submission_field, answer ->> '$.values[0]' AS value
FROM (
    SELECT doc_id, kind, json ->> 'baseEntityId' AS base_entity_id, unnest(json -> '$.obs[*]') AS answer,
        (generate_subscripts(json -> '$.obs[*]', 1) - 1)::INTEGER AS answer_index
    FROM merged_documents
    JOIN form_kinds ON event_type = (json ->> 'eventType') AND (any_type OR (json ->> 'type') = 'Event')
)
