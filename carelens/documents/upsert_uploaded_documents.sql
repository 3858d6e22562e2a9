-- uses: merged_documents
SELECT doc_id, outcome, message_id, json ->> 'type' AS doc_type,
    coalesce(json ->> '_rev', json ->> 'revision') AS revision,
    try_cast(json ->> 'serverVersion' AS BIGINT) AS server_version
FROM merged_documents
