-- uses: given_doses
WITH doses AS (SELECT DISTINCT patient_id, vaccine, number, dose, day FROM given_doses),
gaps AS (
    SELECT patient_id, dose, day AS dose_date, number,
        day - (SELECT max(day) FROM doses o WHERE o.patient_id = d.patient_id AND o.dose = d.dose AND o.day < d.day)
            AS since_same,
        day - (
            SELECT max(day) FROM doses o
            WHERE o.patient_id = d.patient_id AND o.vaccine = d.vaccine AND o.number = d.number - 1 AND o.day <= d.day
        ) AS since_previous
    FROM doses d
)
SELECT patient_id, dose, dose_date, 'repeated' AS problem, since_same::INTEGER AS gap_days
FROM gaps WHERE since_same > 0
UNION ALL SELECT patient_id, dose, dose_date, 'no_previous_dose', NULL
FROM gaps WHERE number > 1 AND since_previous IS NULL
UNION ALL
SELECT patient_id, dose, dose_date, 'too_soon', since_previous::INTEGER
FROM gaps WHERE number > 1 AND since_previous < 28
