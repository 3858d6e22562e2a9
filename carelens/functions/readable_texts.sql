-- Every date text and answer in the store, with the `moment`, `day` or `number` that it reads as.
-- uses: parsed_documents, document_answers
WITH texts AS (
    SELECT unnest([event_date, date_created, json ->> 'birthdate', json ->> 'deathdate']) AS text FROM parsed_documents
    UNION SELECT value FROM document_answers
)
SELECT text,
    CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS TIMESTAMP)
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:?\d\d)?')
            THEN try_cast(regexp_replace(text, '(Z|[+-]\d\d:?\d\d)$', '') AS TIMESTAMP)
        WHEN regexp_full_match(text, '\d\d?-\d\d?-\d{4}') THEN try_strptime(text, '%d-%m-%Y')
    END AS moment,
    moment::DATE AS day,
    CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN try_cast(trim(text) AS DOUBLE) END AS number
FROM texts
WHERE text IS NOT NULL
