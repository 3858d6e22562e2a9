-- The locations of each worker's active memberships, with a null for a membership that has none.
WITH teams AS (
    SELECT person_id, list_filter(team.location_ids, lambda id: id IS NOT NULL) AS ids
    FROM (SELECT person_id, unnest(memberships) AS team FROM staff)
    WHERE team.voided = 0
)
SELECT person_id, unnest(if(len(ids) > 0, ids, [NULL])) AS location_id FROM teams
