-- uses: given_doses
WITH starts AS (
    SELECT * FROM given_doses WHERE dose = 'penta_1'
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY encounter_datetime, encounter_id) = 1
),
followed AS (
    SELECT *, (
        SELECT list(dose) FROM given_doses g WHERE g.patient_id = s.patient_id AND g.day - s.day BETWEEN 0 AND 365
    ) AS reached
    FROM starts s WHERE day <= DATE '2018-06-30'
)
SELECT coalesce(location_id, -1) AS location_id, year(day)::INTEGER AS start_year, count(*) AS started,
    count(*) FILTER ('penta_3' IN reached) AS reached_penta_3,
    count(*) FILTER ('measles_1' IN reached OR 'mr_1' IN reached) AS reached_measles,
    1 - reached_penta_3 / started AS penta_dropout, 1 - reached_measles / started AS measles_dropout
FROM followed
GROUP BY 1, 2
