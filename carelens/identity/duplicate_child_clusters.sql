-- uses: described_persons
WITH RECURSIVE children AS (SELECT * FROM described_persons WHERE voided = 0 AND is_child),
tokens AS (
    SELECT person_id, birthdate, 17 AS sort, lower(trim(unnest(register_ids).identifier, ' ')) AS token FROM children
    UNION SELECT person_id, birthdate, 20, lower(trim(unnest(cards).value, ' ')) FROM children
),
links AS (
    SELECT a.person_id AS a, b.person_id AS b FROM tokens a JOIN tokens b USING (birthdate, sort, token)
    WHERE token NOT IN ('', '0', 'none')
),
reach AS (
    SELECT person_id, person_id AS other FROM children
    UNION SELECT person_id, b FROM reach JOIN links ON a = other
)
SELECT person_id, min(other) AS master_id, count(*) AS cluster_size FROM reach GROUP BY person_id
