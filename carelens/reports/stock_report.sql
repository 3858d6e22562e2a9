-- uses: posted_movements
SELECT DISTINCT ON (date_created, vaccine_type_id, transaction_type, value, provider_id, raw_location, to_from)
    moved_at, vaccine_type, transaction_type, value, provider_id, provider_name, location_name, to_from
FROM posted_movements
