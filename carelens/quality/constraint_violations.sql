-- uses: parsed_documents, document_answers, client_view, readable_texts, described_persons
SELECT 'repeated_field' AS rule, doc_id AS key_1, field AS key_2, count(*) AS row_count
FROM document_answers WHERE kind IS NOT NULL AND field IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'repeated_stock_id', stock_id, '', count(*) FROM stock_moves GROUP BY stock_id HAVING count(*) > 1
UNION ALL
SELECT 'several_register_ids', person_id::VARCHAR, '', len(register_ids)
FROM described_persons WHERE len(register_ids) > 1
UNION ALL
SELECT 'missing_event_date', doc_id, '', 1 FROM parsed_documents LEFT JOIN readable_texts ON text = event_date
WHERE kind IN ('vaccination', 'growth', 'service') AND day IS NULL
UNION ALL SELECT 'missing_gender', client_id, '', 1 FROM client_view WHERE zeir_id IS NOT NULL AND gender IS NULL
UNION ALL SELECT 'malformed_document', doc_id, '', 1 FROM parsed_documents WHERE json IS NULL
