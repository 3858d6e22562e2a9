-- The four default searches, each spelt out.
-- uses: parsed_documents
SELECT 'doses' AS search, doc_id, json ->> '$.obs[1].values[0]' AS value FROM parsed_documents
WHERE event_type IN ('Vaccination', 'Out of Area Service - Vaccination')
UNION ALL
SELECT 'exposed', doc_id, base_entity_id FROM parsed_documents
WHERE type = 'Event' AND true IN [
    (answer ->> 'formSubmissionField') = 'PMTCT_Status'
        AND list_contains(json_extract_string(answer, '$.values[*]'), rpad('703', 36, 'A'))
    FOR answer IN json_extract(json, '$.obs[*]')
]
UNION ALL
SELECT 'lost', doc_id, json ->> '$.identifiers.ZEIR_ID' FROM parsed_documents
WHERE type = 'Client' AND (json -> '$.attributes.lost_to_follow_up')::VARCHAR = 'true'
UNION ALL
-- DuckDB respells numbers, so they are made strings before the shown one is read.
SELECT 'settings', doc_id, regexp_replace(json, '("ratio":\s*)(-?\d[-+.\deE]*)', '\1"\2"', 'g') ->> '$.entries[1].ratio'
FROM parsed_documents
WHERE 0.25 IN [try_cast(ratio::VARCHAR AS DOUBLE) FOR ratio IN json_extract(json, '$.entries[*].ratio')]
