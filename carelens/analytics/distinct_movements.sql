-- Each usable stock movement once, with its local time.
SELECT DISTINCT lower(providerid) AS provider, vaccine_type_id, transaction_type, to_from, value, date_created,
    epoch_ms(date_created // 1000 * 1000) + INTERVAL 2 HOUR AS moved_at, moved_at::DATE AS day
FROM stock_moves
WHERE providerid IS NOT NULL AND value IS NOT NULL AND date_created IS NOT NULL
    AND vaccine_type_id IN ('1', '2', '3', '4', '5', '6')
