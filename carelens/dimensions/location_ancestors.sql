WITH RECURSIVE walk AS (
    SELECT location_id, location_id AS ancestor_id, 0 AS distance, name, parent_location, [location_id] AS seen
    FROM locations
    UNION ALL
    SELECT walk.location_id, up.location_id, distance + 1, up.name, up.parent_location, seen || [up.location_id]
    FROM walk
    JOIN locations up ON up.location_id = walk.parent_location AND NOT list_contains(seen, up.location_id)
)
SELECT location_id, ancestor_id, distance, name AS ancestor_name,
    arg_max(
        CASE WHEN parent_location IS NULL THEN 'root' WHEN parent_location IN seen THEN 'cycle' ELSE 'broken' END,
        distance
    ) OVER (PARTITION BY location_id) AS chain_end
FROM walk
