-- uses: inbox_messages, parsed_documents
WITH arrays AS (
    SELECT message_id, unnest(['client', 'event']) AS kind, unnest([json -> '$.clients', json -> '$.events']) AS ids
    FROM inbox_messages WHERE channel = 'sync'
),
id_lists AS (
    SELECT * FROM arrays WHERE json_type(ids) <> 'NULL'
    QUALIFY bool_and(json_type(ids) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(ids, '$[*]')))
        OVER (PARTITION BY message_id)
),
listed AS (SELECT DISTINCT message_id, kind, unnest(ids ->> '$[*]') AS listed_id FROM id_lists),
held AS (
    SELECT 'client' AS kind, base_entity_id AS listed_id, doc_id, recency FROM parsed_documents WHERE type = 'Client'
    UNION ALL SELECT 'event', json ->> 'formSubmissionId', doc_id, recency FROM parsed_documents WHERE type = 'Event'
)
SELECT message_id, kind, listed_id, count(doc_id) AS documents, arg_max(doc_id, recency) AS doc_id,
    count(doc_id) = 0 AS resend
FROM listed LEFT JOIN held USING (kind, listed_id)
GROUP BY message_id, kind, listed_id
