-- uses: parsed_documents
SELECT * FROM (
    SELECT doc_id AS event_id, uuid, event_type, epoch_ms(version // 1000 * 1000) + INTERVAL 2 HOUR AS stored_at
    FROM parsed_documents WHERE type = 'Event' AND uuid IS NOT NULL AND version IS NOT NULL
) d
WHERE NOT EXISTS (
    SELECT 1 FROM encounters e
    WHERE e.uuid = d.uuid AND e.date_created BETWEEN stored_at - INTERVAL 24 HOUR AND stored_at + INTERVAL 24 HOUR
)
