-- Every stored document with its header fields; `json` is null unless the document is a strict JSON object.
-- uses: form_kinds
WITH checked AS (
    SELECT doc_id,
        CASE WHEN json_valid(doc)
            AND NOT regexp_matches(regexp_replace(doc, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN doc::JSON END AS json
    FROM doc_store
),
objects AS (SELECT doc_id, CASE WHEN json_type(json) = 'OBJECT' THEN json END AS json FROM checked)
SELECT doc_id, json,
    json ->> 'type' AS type,
    json ->> 'eventType' AS event_type,
    json ->> 'baseEntityId' AS base_entity_id,
    json ->> 'eventDate' AS event_date,
    json ->> 'providerId' AS provider_id,
    json ->> 'locationId' AS location_id,
    json ->> 'dateCreated' AS date_created,
    json ->> '$.identifiers.MRS_UUID' AS uuid,
    try_cast(json ->> 'serverVersion' AS BIGINT) AS version,
    row_number() OVER (ORDER BY try_cast(json ->> 'serverVersion' AS BIGINT) NULLS FIRST, doc_id) AS recency,
    (SELECT kind FROM form_kinds k
        WHERE k.event_type = (json ->> 'eventType') AND (k.any_type OR (json ->> 'type') = 'Event')) AS kind
FROM objects
