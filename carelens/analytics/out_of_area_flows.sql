WITH placed AS (
    SELECT e.*, if(
        list_contains(tag_ids, 5) AND NOT list_contains(tag_ids, 4), coalesce(parent_location, location_id), location_id
    ) AS facility
    FROM encounters e JOIN locations USING (location_id) WHERE voided = 0
),
homes AS (
    SELECT patient_id, facility AS home_facility FROM placed WHERE encounter_type = 1
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY encounter_datetime, encounter_id) = 1
),
trips AS (
    SELECT DISTINCT home_facility, facility AS service_facility, patient_id, encounter_datetime::DATE
    FROM placed JOIN homes USING (patient_id) WHERE encounter_type IN (2, 4, 5)
)
SELECT home_facility, service_facility, count(*) AS visits, count(DISTINCT patient_id) AS children,
    count(*) / (SELECT count(*) FROM trips o WHERE o.home_facility = t.home_facility) AS share,
    row_number() OVER (PARTITION BY home_facility ORDER BY count(*) DESC, service_facility)::INTEGER AS destination_rank
FROM trips t
WHERE home_facility <> service_facility
GROUP BY home_facility, service_facility
