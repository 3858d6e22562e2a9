-- uses: duplicate_child_clusters
WITH people AS (
    SELECT person_id, coalesce(master_id, person_id) AS owner, voided,
        [i.identifier FOR i IN identifiers IF i.voided = 0] AS held,
        (SELECT count(*) FROM encounters e WHERE e.patient_id = p.person_id) AS encounter_count,
        (SELECT count(*) FROM obs o WHERE o.person_id = p.person_id) AS obs_count
    FROM persons p LEFT JOIN duplicate_child_clusters USING (person_id)
),
owners AS (
    SELECT owner AS person_id, flatten(list(held)) AS held,
        sum(encounter_count) AS encounter_count, sum(obs_count) AS obs_count
    FROM people GROUP BY owner
)
SELECT person_id, nullif(owner, person_id) AS merged_into, if(owner = person_id, voided, 1) AS voided,
    list_sort(list_distinct(coalesce(o.held, p.held, []))) AS identifiers,
    coalesce(o.encounter_count, 0)::BIGINT AS encounter_count, coalesce(o.obs_count, 0)::BIGINT AS obs_count
FROM people p LEFT JOIN owners o USING (person_id)
