-- uses: document_answers
SELECT doc_id AS event_id, answer_index, kind, base_entity_id, field AS form_submission_field, value
FROM document_answers
WHERE kind IS NOT NULL
