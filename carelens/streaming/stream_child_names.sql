-- uses: inbox_messages
WITH messages AS (SELECT * FROM inbox_messages WHERE channel = 'children'),
opened AS (
    SELECT message_id, if(json_type(json) = 'ARRAY', json_extract(json, '$[*].child'), NULL) AS entries FROM messages
)
SELECT message_id, if(entries IS NULL, 'failure', 'success') AS route,
    [
        coalesce(child ->> 'fullName', concat(child ->> 'firstName', ' ', child ->> 'lastName'))
        FOR child IN entries IF json_type(child) = 'OBJECT'
    ] AS children
FROM opened
