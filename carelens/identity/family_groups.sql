-- uses: described_persons
WITH RECURSIVE named AS (
    SELECT * FROM (SELECT person_id AS a, unnest(relatives).person_a AS b FROM persons)
    WHERE b IN (SELECT person_id FROM persons)
),
links AS (SELECT a, b FROM named UNION SELECT b, a FROM named),
reach AS (
    SELECT person_id, person_id AS other FROM persons
    UNION SELECT person_id, b FROM reach JOIN links ON a = other
)
SELECT reach.person_id, min(other) AS family_id, count(*) AS family_size, count(*) FILTER (is_child) AS family_children
FROM reach JOIN described_persons p ON p.person_id = other
GROUP BY reach.person_id
