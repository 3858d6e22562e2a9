-- uses: newest_clients
WITH RECURSIVE descent AS (
    SELECT base_entity_id, base_entity_id AS root_id, 0 AS generation,
        if(mother IS NULL, 'complete', 'mother_missing') AS status
    FROM newest_clients WHERE mother IS NULL OR mother NOT IN (SELECT base_entity_id FROM newest_clients)
    UNION ALL
    SELECT child.base_entity_id, root_id, generation + 1, status
    FROM descent JOIN newest_clients child ON child.mother = descent.base_entity_id
)
SELECT base_entity_id, root_id, generation, coalesce(status, 'cycle') AS status
FROM newest_clients LEFT JOIN descent USING (base_entity_id)
