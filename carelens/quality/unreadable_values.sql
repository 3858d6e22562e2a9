-- uses: parsed_documents, document_answers, readable_texts
WITH keys AS (
    SELECT doc_id, json, unnest(['birthdate', 'deathdate', 'dateCreated']) AS field
    FROM parsed_documents WHERE type = 'Client'
    UNION SELECT doc_id, json, unnest(['eventDate', 'dateCreated']) FROM parsed_documents WHERE kind IS NOT NULL
),
typed AS (
    SELECT doc_id, field, -1 AS answer_index, 'date' AS expected, json ->> field AS raw_value FROM keys
    UNION ALL
    SELECT doc_id, field, answer_index, if(field = 'First_Health_Facility_Contact', 'date', 'number'), value
    FROM document_answers
    WHERE kind = 'birth' AND field IN ('First_Health_Facility_Contact', 'Birth_Weight')
        OR kind = 'growth' AND field IN ('Weight_Kgs', 'Z_Score_Weight_Age')
)
SELECT typed.* FROM typed JOIN readable_texts ON text = raw_value
WHERE if(expected = 'date', day IS NULL, number IS NULL)
