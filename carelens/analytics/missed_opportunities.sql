-- uses: given_doses
WITH visits AS (
    SELECT DISTINCT patient_id, encounter_datetime::DATE AS day,
        unnest(['penta_2', 'penta_3']) AS dose, unnest(['penta_1', 'penta_2']) AS previous
    FROM encounters WHERE voided = 0 AND encounter_type IN (2, 4, 5)
),
chances AS (
    SELECT *, (patient_id, dose, day) NOT IN (SELECT (patient_id, dose, day) FROM given_doses) AS is_missed
    FROM visits v
    WHERE day - (SELECT min(day) FROM given_doses g WHERE g.patient_id = v.patient_id AND g.dose = v.previous) >= 28
        AND NOT EXISTS (
            SELECT 1 FROM given_doses g WHERE g.patient_id = v.patient_id AND g.dose = v.dose AND g.day < v.day
        )
)
SELECT date_trunc('month', day)::DATE AS month, dose, count(*) AS opportunities, count(*) FILTER (is_missed) AS missed,
    count(DISTINCT patient_id) FILTER (is_missed) AS children_missed
FROM chances
GROUP BY ALL
