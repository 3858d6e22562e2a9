-- uses: parsed_documents, client_view, readable_texts
WITH deaths AS (
    SELECT base_entity_id, min(day) AS death_date
    FROM (
        SELECT base_entity_id, death_date AS text FROM client_view
        UNION ALL SELECT base_entity_id, event_date FROM parsed_documents WHERE kind = 'death'
    ) JOIN readable_texts USING (text)
    WHERE base_entity_id <> ''
    GROUP BY base_entity_id
)
SELECT doc_id AS event_id, base_entity_id, kind, day AS event_date, death_date,
    (day - death_date)::INTEGER AS days_after
FROM parsed_documents d JOIN deaths USING (base_entity_id) JOIN readable_texts ON text = d.event_date
WHERE kind IN ('vaccination', 'growth', 'service') AND day > death_date
