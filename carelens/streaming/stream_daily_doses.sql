-- uses: documented_doses
SELECT day AS event_date, dose, count(DISTINCT base_entity_id) AS children, count(DISTINCT doc_id) AS submissions
FROM documented_doses
WHERE base_entity_id <> '' AND day IS NOT NULL AND lower(provider_id) IS DISTINCT FROM 'biddemo'
GROUP BY ALL
