WITH ruled AS (
    SELECT *, unnest(['facility_first', 'zone_first', 'tagged_only']) AS rule,
        coalesce(list_contains(tag_ids, 4), false) AS is_facility, coalesce(list_contains(tag_ids, 5), false) AS is_zone
    FROM locations
),
placed AS (
    SELECT l.location_id, l.name, rule, if(rule = 'tagged_only', '(?i)^so ', '^(so|we) ') AS prefix,
        CASE
            WHEN is_zone AND NOT (is_facility AND rule = 'facility_first') THEN parent.parent_location
            WHEN is_facility OR rule <> 'tagged_only' THEN l.parent_location
        END AS district_id
    FROM ruled l
    LEFT JOIN locations parent ON parent.location_id = l.parent_location
)
SELECT l.location_id, rule, regexp_replace(l.name, prefix, '') AS facility_name,
    district_id, regexp_replace(district.name, prefix, '') AS district_name,
    district.parent_location AS province_id, regexp_replace(province.name, prefix, '') AS province_name
FROM placed l
LEFT JOIN locations district ON district.location_id = l.district_id
LEFT JOIN locations province ON province.location_id = district.parent_location
