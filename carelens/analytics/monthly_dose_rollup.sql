-- uses: given_doses, admin_areas
WITH placed AS (
    SELECT patient_id, day, dose,
        unnest(['location', 'district', 'province', 'country']) AS level,
        unnest([
            coalesce(area.location_id, -1), if(district_name IS NULL, -1, district_id),
            if(province_name IS NULL, -1, province_id), 0
        ]) AS area_id
    FROM given_doses d
    LEFT JOIN admin_areas area ON area.location_id = d.location_id AND area.rule = 'zone_first'
    WHERE provider_id IS DISTINCT FROM 1
)
SELECT level, area_id, date_trunc('month', day)::DATE AS month, dose,
    count(DISTINCT (patient_id, day)) AS doses, count(DISTINCT patient_id) AS children
FROM placed
GROUP BY ALL
