WITH days AS (
    SELECT person_id, obs_datetime::DATE AS weighed_on, arg_max(value_numeric, obs_id) AS weight
    FROM obs WHERE concept_id = 5089 AND value_numeric > 0 AND value_numeric <= 50 GROUP BY ALL
)
SELECT *, lag(weighed_on) OVER history AS previous_on, lag(weight) OVER history AS previous_weight
FROM days
WINDOW history AS (PARTITION BY person_id ORDER BY weighed_on)
QUALIFY weighed_on = max(weighed_on) OVER (PARTITION BY person_id) AND weight <= previous_weight
