-- uses: repeated_weighings, event_view
WITH doomed AS (
    SELECT * FROM encounters ANTI JOIN event_view USING (uuid)
    WHERE encounter_id IN (SELECT unnest(ids) FROM repeated_weighings)
)
SELECT * FROM encounters ANTI JOIN doomed USING (encounter_id)
UNION ALL
SELECT * REPLACE (
    1 AS voided, 1 AS voided_by, TIMESTAMP '2019-07-01' AS date_voided, 'Duplicate Encounter' AS void_reason
)
FROM doomed
