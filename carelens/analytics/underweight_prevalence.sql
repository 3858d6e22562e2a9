-- uses: admin_areas
WITH latest AS (
    SELECT e.location_id, date_trunc('quarter', encounter_datetime)::DATE AS quarter, value_numeric AS z
    FROM obs o JOIN encounters e USING (encounter_id)
    WHERE concept_id = 162584 AND value_numeric BETWEEN -6 AND 5 AND voided = 0
    QUALIFY row_number() OVER (PARTITION BY patient_id, quarter ORDER BY encounter_datetime DESC, obs_id DESC) = 1
)
SELECT if(district_name IS NULL, -1, district_id) AS district_id, quarter, count(*) AS children,
    count(*) FILTER (z < -2) AS underweight, count(*) FILTER (z < -3) AS severely_underweight,
    underweight / children AS prevalence
FROM latest
LEFT JOIN admin_areas area ON area.location_id = latest.location_id AND area.rule = 'zone_first'
GROUP BY 1, 2
