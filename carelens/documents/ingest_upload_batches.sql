-- uses: envelope_items
SELECT message_id, kind, item_index,
    coalesce(json ->> '_id', json ->> 'id') AS doc_id,
    coalesce(json ->> '_rev', json ->> 'revision') AS revision,
    json ->> 'baseEntityId' AS base_entity_id,
    try_cast(json ->> 'serverVersion' AS BIGINT) AS server_version
FROM envelope_items
