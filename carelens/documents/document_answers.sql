-- Every answer of every document, of a known kind or not.
-- uses: parsed_documents
SELECT * EXCLUDE (answer), answer ->> 'formSubmissionField' AS field, answer ->> '$.values[0]' AS value
FROM (
    SELECT * EXCLUDE (json), unnest(json -> '$.obs[*]') AS answer,
        (generate_subscripts(json -> '$.obs[*]', 1) - 1)::INTEGER AS answer_index
    FROM parsed_documents
)
