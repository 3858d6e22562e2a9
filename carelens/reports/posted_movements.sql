-- Every movement of a known provider, once for each of their locations, with its raw and its shown values.
-- uses: workers, postings
SELECT m.*, w.person_id AS provider_id, coalesce(w.name, ' ') AS provider_name, l.name AS raw_location,
    regexp_replace(l.name, '^(so|we) ', '') AS location_name,
    epoch_ms(m.date_created // 1000 * 1000) + INTERVAL 2 HOUR AS moved_at,
    coalesce(
        map(['1', '2', '3', '4', '5', '6'], ['BCG', 'OPV', 'Penta', 'PCV', 'Rota', 'M/MR'])[m.vaccine_type_id], 'other'
    ) AS vaccine_type
FROM stock_moves m
JOIN workers w ON w.login = lower(m.providerid) AND w.login <> 'biddemo'
LEFT JOIN postings USING (person_id)
LEFT JOIN locations l USING (location_id)
