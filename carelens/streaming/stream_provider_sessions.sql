WITH gaps AS (
    SELECT *, date_created - lag(date_created) OVER (PARTITION BY provider_id ORDER BY date_created) AS gap
    FROM encounters WHERE provider_id IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY provider_id ORDER BY date_created) AS session
    FROM gaps
)
SELECT provider_id, min(date_created) AS session_start, max(date_created) AS session_end, count(*) AS encounters,
    count(DISTINCT patient_id) AS patients, min(encounter_datetime) AS oldest_visit
FROM numbered
GROUP BY provider_id, session
