-- uses: parsed_documents, document_answers, documented_doses, readable_texts
WITH days AS (
    SELECT base_entity_id, day, string_agg(DISTINCT dose, ',' ORDER BY dose) AS doses
    FROM documented_doses WHERE base_entity_id <> '' GROUP BY ALL
)
SELECT d.doc_id AS event_id, d.base_entity_id, t.day AS event_date,
    (
        SELECT lower(trim(arg_max_null(value, answer_index), ' ')) FROM document_answers a
        WHERE a.doc_id = d.doc_id AND field = 'Reaction'
    ) AS reaction,
    days.day AS vaccination_date, (t.day - days.day)::INTEGER AS days_after, days.doses
FROM parsed_documents d
LEFT JOIN readable_texts t ON t.text = d.event_date
LEFT JOIN days ON days.base_entity_id = d.base_entity_id AND t.day - days.day BETWEEN 0 AND 30
WHERE d.kind = 'aefi'
QUALIFY row_number() OVER (PARTITION BY d.doc_id ORDER BY days.day DESC) = 1
