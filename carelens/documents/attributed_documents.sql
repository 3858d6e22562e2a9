-- Every document with its worker and facility.
-- uses: parsed_documents, workers, postings
SELECT d.*, w.login, w.person_id, w.name AS worker_name, coalesce(w.person_id::VARCHAR, d.provider_id) AS provider,
    named.id AS named_facility, coalesce(named.id, team.id) AS facility_id
FROM parsed_documents d
LEFT JOIN workers w ON w.login = lower(d.provider_id)
LEFT JOIN (SELECT uuid, max(location_id) AS id FROM locations GROUP BY ALL) named ON named.uuid = d.location_id
LEFT JOIN (SELECT person_id, min(location_id) AS id FROM postings GROUP BY ALL) team ON team.person_id = w.person_id
