WITH days AS (
    SELECT patient_id, encounter_datetime::DATE AS day, arg_max(value_numeric, obs_id) AS weight
    FROM obs JOIN encounters USING (encounter_id)
    WHERE concept_id = 5089 AND value_numeric > 0 AND value_numeric <= 50 AND voided = 0
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(weight) OVER history AS earlier, row_number() OVER history AS step,
        count(*) OVER (PARTITION BY patient_id) AS last_step
    FROM days WINDOW history AS (PARTITION BY patient_id ORDER BY day)
),
faltering AS (
    SELECT *, step - row_number() OVER (PARTITION BY patient_id ORDER BY day) AS run FROM steps WHERE weight <= earlier
)
SELECT patient_id, min(day) AS start_date, max(day) AS end_date, count(*) AS weighings,
    arg_min(earlier, day) AS weight_before, arg_max(weight, day) AS end_weight, bool_or(step = last_step) AS ongoing
FROM faltering
GROUP BY patient_id, run
HAVING count(*) >= 2
