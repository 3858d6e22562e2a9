-- uses: parsed_documents, newest_clients
WITH places AS (
    SELECT DISTINCT f.location_id AS facility_id, p.uuid AS location_id
    FROM locations f JOIN locations p ON f.location_id IN (p.location_id, p.parent_location)
    WHERE list_contains(f.tag_ids, 4)
),
paged AS (
    SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY version, doc_id) - 1 AS earlier,
        (earlier // 500 + 1)::INTEGER AS page
    FROM parsed_documents JOIN places USING (location_id) WHERE type = 'Event' AND version > 0
)
SELECT facility_id, page, 'event' AS kind, (earlier % 500 + 1)::INTEGER AS position, doc_id, version AS server_version
FROM paged
UNION ALL
SELECT facility_id, page, 'client', (row_number() OVER (PARTITION BY facility_id, page ORDER BY client_id))::INTEGER,
    client_id, version
FROM (SELECT DISTINCT facility_id, page, base_entity_id FROM paged) JOIN newest_clients USING (base_entity_id)
