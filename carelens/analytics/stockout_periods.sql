-- uses: distinct_movements
WITH changes AS (SELECT provider, vaccine_type_id, day, sum(value) AS change FROM distinct_movements GROUP BY ALL),
days AS (
    SELECT provider, vaccine_type_id, unnest(generate_series(min(day), DATE '2019-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM changes GROUP BY provider, vaccine_type_id
),
empty_days AS (
    SELECT provider, vaccine_type_id, day,
        sum(change) OVER (PARTITION BY provider, vaccine_type_id ORDER BY day) AS balance
    FROM days LEFT JOIN changes USING (provider, vaccine_type_id, day)
    QUALIFY balance <= 0
),
runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY provider, vaccine_type_id ORDER BY day)::INTEGER AS run
    FROM empty_days
)
SELECT provider, vaccine_type_id, min(day) AS start_date, max(day) AS end_date, count(*)::INTEGER AS days,
    min(balance)::BIGINT AS lowest_balance, max(day) = DATE '2019-06-30' AS ongoing
FROM runs
GROUP BY provider, vaccine_type_id, run
