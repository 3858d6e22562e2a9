-- uses: inbox_messages
WITH messages AS (SELECT * FROM inbox_messages WHERE channel = 'contacts'),
opened AS (
    SELECT message_id, if(json_type(json) = 'OBJECT', json_extract(json, '$.results[*]'), NULL) AS results FROM messages
)
SELECT message_id, if(results IS NULL, 'failure', 'success') AS route,
    [contact ->> '$.uuid' FOR contact IN results] AS rapidproid,
    [try_cast(contact ->> '$.blocked' AS BOOLEAN) FOR contact IN results] AS blocked,
    [try_cast(contact ->> '$.stopped' AS BOOLEAN) FOR contact IN results] AS stopped
FROM opened
