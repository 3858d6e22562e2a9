-- uses: newest_clients
SELECT zeir_id, count(*) AS holders, min(born_on) AS earliest_birth, max(born_on) AS latest_birth,
    CASE
        WHEN count(DISTINCT born_on) > 1 THEN 'reused_id'
        WHEN bool_or(born_on IS NULL) THEN 'unclear'
        ELSE 'registered_twice'
    END AS verdict
FROM newest_clients
WHERE zeir_id IS NOT NULL
GROUP BY zeir_id
HAVING count(*) > 1
