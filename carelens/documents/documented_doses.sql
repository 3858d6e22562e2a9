-- Every answer of a vaccination form that records a dose.
-- uses: document_answers, scheduled_doses, readable_texts
SELECT a.doc_id, a.base_entity_id, a.provider_id, s.dose, s.stock_type, t.day
FROM document_answers a
JOIN scheduled_doses s USING (field)
LEFT JOIN readable_texts t ON t.text = a.event_date
WHERE a.kind = 'vaccination'
