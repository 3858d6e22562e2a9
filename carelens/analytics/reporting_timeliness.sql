WITH facilities AS (SELECT location_id FROM locations WHERE list_contains(tag_ids, 4)),
months AS (
    SELECT location_id, unnest(generate_series(DATE '2013-07-01', DATE '2019-06-01', INTERVAL 1 MONTH))::DATE AS month
    FROM facilities
),
reported AS (
    SELECT CASE WHEN list_contains(tag_ids, 4) THEN location_id WHEN list_contains(tag_ids, 5) THEN parent_location END
            AS location_id,
        date_trunc('month', encounter_datetime)::DATE AS month, date_created,
        date_created::DATE - encounter_datetime::DATE AS delay
    FROM encounters JOIN locations USING (location_id) WHERE voided = 0
)
SELECT location_id, month, count(delay) AS encounters,
    count(*) FILTER (date_created < month + INTERVAL 1 MONTH + INTERVAL 7 DAY) AS on_time,
    median(delay)::DOUBLE AS median_delay_days, max(delay)::INTEGER AS max_delay_days
FROM months LEFT JOIN reported USING (location_id, month)
GROUP BY ALL
