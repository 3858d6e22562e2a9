-- The document store after all uploads.
-- uses: parsed_documents, envelope_items
WITH uploads AS (
    SELECT *, coalesce(json ->> '_id', json ->> 'id') AS doc_id, try_cast(json ->> 'serverVersion' AS BIGINT) AS version
    FROM envelope_items
    WHERE kind IN ('client', 'event') AND doc_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY doc_id ORDER BY version DESC NULLS LAST, message_id DESC, kind DESC, item_index DESC
    ) = 1
)
SELECT coalesce(s.doc_id, u.doc_id) AS doc_id,
    CASE
        WHEN s.doc_id IS NULL THEN 'inserted'
        WHEN u.version > s.version OR (u.version IS NOT NULL AND s.version IS NULL) THEN 'updated'
        ELSE 'kept'
    END AS outcome,
    if(outcome = 'kept', NULL, u.message_id) AS message_id,
    if(outcome = 'kept', s.json, u.json) AS json
FROM parsed_documents s
FULL JOIN uploads u ON u.doc_id = s.doc_id
