WITH secrets AS (
    SELECT base_entity_id, unnest(['first_name', 'last_name', 'unique_id']) AS leaked,
        lower(trim(unnest([first_name, last_name, unique_id]), ' ')) AS value
    FROM core_records WHERE kind = 'client'
),
bodies AS (
    SELECT *,
        CASE WHEN json_valid(body)
            AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN body::JSON END AS json
    FROM core_records
),
texts AS (
    SELECT record_id, base_entity_id, coalesce(answer ->> 'formSubmissionField', '') AS field,
        unnest(answer ->> '$.values[*]') AS text
    FROM (SELECT *, unnest(json -> '$.obs[*]') AS answer FROM bodies WHERE kind = 'event')
    UNION ALL
    SELECT record_id, base_entity_id, unnest(json_keys(fields)), unnest(fields ->> '$.*')
    FROM (SELECT *, unnest(json -> '$.addresses[*].addressFields') AS fields FROM bodies WHERE kind = 'client')
)
SELECT DISTINCT record_id, field, leaked
FROM texts JOIN secrets USING (base_entity_id)
WHERE length(value) >= 4 AND contains(lower(text), value)
