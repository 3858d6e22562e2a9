-- uses: distinct_movements
WITH moves AS (SELECT *, date_trunc('month', day)::DATE AS month FROM distinct_movements),
months AS (
    SELECT provider, vaccine_type_id,
        unnest(generate_series(min(month), DATE '2019-06-01', INTERVAL 1 MONTH))::DATE AS month
    FROM moves GROUP BY provider, vaccine_type_id
)
SELECT provider, vaccine_type_id, l.month,
    sum(if(m.month < l.month, value, 0))::BIGINT AS opening,
    sum(if(m.month = l.month AND transaction_type = 'received', value, 0))::BIGINT AS received,
    -sum(if(m.month = l.month AND transaction_type = 'issued', value, 0))::BIGINT AS issued,
    sum(if(m.month = l.month AND coalesce(transaction_type, '') NOT IN ('received', 'issued'), value, 0))::BIGINT
        AS adjusted,
    sum(if(m.month <= l.month, value, 0))::BIGINT AS closing
FROM months l JOIN moves m USING (provider, vaccine_type_id)
GROUP BY ALL
