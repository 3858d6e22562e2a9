-- uses: care_given, attributed_documents, newest_clients
SELECT * FROM (
    SELECT doc_id AS event_id, kind, base_entity_id, provider AS provider_id, facility_id,
        CASE
            WHEN provider = '2' THEN 'demo_account'
            WHEN client_id IS NULL THEN 'no_client'
            WHEN zeir_id IS NULL THEN 'no_register_id'
            WHEN doc_id NOT IN (SELECT doc_id FROM care_given) THEN 'no_care_recorded'
        END AS reason
    FROM attributed_documents LEFT JOIN newest_clients USING (base_entity_id)
    WHERE kind IN ('vaccination', 'growth', 'service')
)
WHERE reason IS NOT NULL
