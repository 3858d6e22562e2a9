-- The newest client document of each person, with its birth day read.
-- uses: parsed_documents, client_view, readable_texts
SELECT c.*, d.json, d.version, born.day AS born_on
FROM client_view c
JOIN parsed_documents d ON d.doc_id = c.client_id
LEFT JOIN readable_texts born ON born.text = c.birth_date
WHERE c.base_entity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.base_entity_id ORDER BY d.recency DESC) = 1
