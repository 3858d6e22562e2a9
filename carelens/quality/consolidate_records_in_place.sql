-- uses: backfill_encounter_locations, duplicate_child_clusters
WITH merges AS (SELECT person_id, master_id FROM duplicate_child_clusters WHERE person_id <> master_id),
held AS (
    SELECT * FROM (SELECT person_id, unnest(identifiers) AS i FROM persons)
    WHERE i.voided = 0 AND i.identifier IS NOT NULL
),
gains AS (
    SELECT person_id, list(i ORDER BY i.identifier, i.identifier_type NULLS FIRST) AS gained
    FROM (SELECT master_id AS person_id, i FROM held JOIN merges USING (person_id) EXCEPT SELECT * FROM held)
    GROUP BY person_id
),
kin AS (
    SELECT named.person_id, list(if(
        r IS NULL, NULL, {'person_a': coalesce(master_id, r.person_a), 'relationship': r.relationship}
    ) ORDER BY place) AS renamed
    FROM (SELECT person_id, unnest(relatives) AS r, generate_subscripts(relatives, 1) AS place FROM persons) named
    LEFT JOIN merges ON merges.person_id = r.person_a
    GROUP BY named.person_id
),
people AS (
    SELECT person_id,
        to_json({'voided': voided, 'identifiers': identifiers, 'relatives': relatives})::VARCHAR AS old_value,
        to_json({
            'voided': if(master_id IS NULL, voided, 1),
            'identifiers': if(gained IS NULL, identifiers, gained || identifiers),
            'relatives': coalesce(renamed, relatives)
        })::VARCHAR AS new_value
    FROM persons LEFT JOIN merges USING (person_id) LEFT JOIN gains USING (person_id) LEFT JOIN kin USING (person_id)
)
SELECT 'backfill' AS job, encounter_id::VARCHAR AS row_key, 'updated' AS action, patient_id AS person_id,
    NULL::VARCHAR AS old_value, filled.location_id::VARCHAR AS new_value
FROM backfill_encounter_locations filled JOIN encounters USING (encounter_id) WHERE filled_from <> 'own'
UNION ALL
SELECT 'merge', 'persons/' || person_id, 'updated', person_id, old_value, new_value
FROM people WHERE old_value <> new_value
UNION ALL
SELECT 'merge', 'encounters/' || encounter_id, 'updated', master_id, patient_id::VARCHAR, master_id::VARCHAR
FROM encounters JOIN merges ON patient_id = person_id
UNION ALL
SELECT 'merge', 'obs/' || obs_id, 'updated', master_id, person_id::VARCHAR, master_id::VARCHAR
FROM obs JOIN merges USING (person_id)
