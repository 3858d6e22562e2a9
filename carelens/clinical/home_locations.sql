-- The location that each person's latest-created address names.
WITH latest AS (
    SELECT person_id, address.address4 AS name
    FROM (SELECT person_id, unnest(addresses) AS address, generate_subscripts(addresses, 1) AS place FROM persons)
    WHERE address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY address.date_created DESC NULLS LAST, place DESC) = 1
)
SELECT person_id, max(location_id) AS location_id FROM latest JOIN locations USING (name) GROUP BY person_id
