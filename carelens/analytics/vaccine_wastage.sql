-- uses: distinct_movements, documented_doses
WITH taken AS (
    SELECT provider, vaccine_type_id, year(day)::INTEGER AS year, -sum(value)::BIGINT AS doses
    FROM distinct_movements WHERE transaction_type = 'issued' GROUP BY ALL
),
used AS (
    SELECT lower(provider_id) AS provider, stock_type AS vaccine_type_id, year(day)::INTEGER AS year,
        count(DISTINCT (base_entity_id, dose, day)) AS doses
    FROM documented_doses WHERE provider_id IS NOT NULL AND base_entity_id <> '' AND day IS NOT NULL GROUP BY ALL
)
SELECT provider, vaccine_type_id, year, coalesce(taken.doses, 0) AS issued, coalesce(used.doses, 0) AS given,
    if(issued > 0, (issued - given) / issued, NULL) AS wastage_rate
FROM taken FULL JOIN used USING (provider, vaccine_type_id, year)
