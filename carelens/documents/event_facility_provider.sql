-- uses: attributed_documents
SELECT doc_id AS event_id, provider AS provider_id, coalesce(worker_name, provider) AS provider_name,
    provider IS NOT DISTINCT FROM '2' AS is_demo, facility_id,
    CASE WHEN named_facility IS NOT NULL THEN 'uuid' WHEN facility_id IS NOT NULL THEN 'team' END AS facility_source
FROM attributed_documents
WHERE type = 'Event'
