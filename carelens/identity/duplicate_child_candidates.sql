-- DuckDB counts edits in bytes, so the characters of each pair of names are first renamed to single bytes.
-- uses: described_persons
WITH named AS (
    SELECT person_id, birthdate, lower(trim(active_name.given_name, ' ')) AS given,
        lower(trim(active_name.family_name, ' ')) AS family, [entry.person_a FOR entry IN relatives] AS kin
    FROM described_persons WHERE voided = 0 AND is_child AND given <> '' AND family <> ''
),
pairs AS (
    SELECT a, b, array_to_string(list_distinct(string_split(a.given || b.given, '')), '') AS letters,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM named a JOIN named b ON a.birthdate = b.birthdate AND a.family = b.family AND a.person_id < b.person_id
)
SELECT a.person_id AS person_a, b.person_id AS person_b,
    levenshtein(translate(a.given, letters, bytes), translate(b.given, letters, bytes))::INTEGER AS name_distance,
    coalesce(list_has_any(a.kin, b.kin), false) AS shared_relative
FROM pairs
WHERE name_distance <= 2
