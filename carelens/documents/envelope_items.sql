-- Every element of an accepted upload envelope, and one row for each rejected envelope.
-- uses: inbox_messages
WITH envelopes AS (SELECT * FROM inbox_messages WHERE channel = 'sync'),
arrays AS (
    SELECT * FROM (
        SELECT message_id, unnest(['client', 'event', 'stock']) AS kind,
            unnest([json -> '$.clients', json -> '$.events', json -> '$.stocks']) AS items
        FROM envelopes
    )
    WHERE json_type(items) <> 'NULL'
),
accepted AS (
    SELECT message_id FROM arrays GROUP BY message_id
    HAVING bool_and(json_type(items) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(items, '$[*]')))
)
SELECT message_id, kind, (generate_subscripts(items -> '$[*]', 1) - 1)::INTEGER AS item_index,
    unnest(items -> '$[*]') AS json
FROM arrays SEMI JOIN accepted USING (message_id)
UNION ALL
SELECT message_id, 'rejected', 0, NULL FROM envelopes ANTI JOIN accepted USING (message_id)
