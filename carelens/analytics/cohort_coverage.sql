-- uses: described_persons, scheduled_doses, given_doses
WITH cards AS (
    SELECT person_id, birthdate, unnest((SELECT list(dose) FROM scheduled_doses)) AS dose
    FROM described_persons WHERE voided = 0 AND is_child AND birthdate <= DATE '2018-06-30'
),
ages AS (
    SELECT *,
        (SELECT min(day) FROM given_doses g WHERE g.patient_id = c.person_id AND g.dose = c.dose) - birthdate AS age
    FROM cards c
)
SELECT date_trunc('quarter', birthdate)::DATE AS cohort, dose, count(*) AS children, count(age) AS vaccinated,
    count(*) FILTER (age BETWEEN 0 AND 364) AS in_first_year, count(age) / count(*) AS coverage,
    median(age)::DOUBLE AS median_age_days
FROM ages
GROUP BY ALL
