WITH members AS (SELECT * FROM (SELECT person_id, unnest(memberships) AS team FROM staff) WHERE team IS NOT NULL)
SELECT 'location' AS table_name, count(*) AS row_count, count(DISTINCT location_id) AS distinct_keys FROM locations
UNION ALL
SELECT 'location_tag_map', count(*), count(DISTINCT location_id)
FROM (SELECT location_id, unnest(tag_ids) AS tag FROM locations) WHERE tag IS NOT NULL
UNION ALL SELECT 'users', count(username), count(DISTINCT lower(username)) FROM staff
UNION ALL SELECT 'provider', count(provider_id), count(DISTINCT provider_id) FROM staff
UNION ALL
SELECT 'person_name', count(*), count(DISTINCT person_id)
FROM (SELECT person_id, unnest(names) AS entry FROM staff) WHERE entry IS NOT NULL
UNION ALL SELECT 'team_member', count(*), count(DISTINCT person_id) FROM members
UNION ALL SELECT 'member_location', count(id), count(DISTINCT id)
FROM (SELECT unnest(team.location_ids) id FROM members)
UNION ALL SELECT 'concept_name', count(*), count(DISTINCT concept_id) FROM concept_names
