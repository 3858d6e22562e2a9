-- uses: encounter_report
SELECT * REPLACE (
    max(encounter_id) AS encounter_id, max(z_score) AS z_score, max(fac_id) AS fac_id, max(fac_name) AS fac_name,
    max(district_id) AS district_id, max(district_name) AS district_name, max(province_id) AS province_id,
    max(province_name) AS province_name, max(provider_id) AS provider_id, max(provider_name) AS provider_name
)
FROM encounter_report
WHERE coalesce(*COLUMNS('^(child_weighed|vitamin_a|mebendezol|[a-z]+\d)$')) = 1
GROUP BY ALL
