-- uses: parsed_documents, readable_texts
WITH documented AS (
    SELECT uuid, doc_id, day, count(*) OVER (PARTITION BY uuid) AS copies
    FROM parsed_documents LEFT JOIN readable_texts ON text = event_date
    WHERE type = 'Event' AND uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY recency DESC) = 1
),
entered AS (SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY encounter_id DESC) = 1)
SELECT uuid, coalesce(copies, 0) AS event_count, doc_id AS event_id, encounter_id,
    CASE
        WHEN encounter_id IS NULL THEN 'only_event'
        WHEN doc_id IS NULL THEN 'only_encounter'
        WHEN voided <> 0 THEN 'voided'
        WHEN day IS NULL THEN 'no_date'
        WHEN day <> encounter_datetime::DATE THEN 'date_differs'
        ELSE 'matched'
    END AS status
FROM documented FULL JOIN entered USING (uuid)
