-- uses: distinct_movements
SELECT provider, vaccine_type_id, sum(value)::BIGINT AS balance, count(*) AS movements, max(moved_at) AS last_moved_at,
    sum(value) <= 0 AS out_of_stock
FROM distinct_movements
GROUP BY ALL
