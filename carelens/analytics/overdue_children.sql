-- uses: newest_clients, parsed_documents, documented_doses
WITH due AS (
    SELECT base_entity_id, zeir_id, home_facility,
        unnest([
            'bcg_1', 'opv_1', 'pcv_1', 'penta_1', 'rota_1', 'opv_2', 'pcv_2', 'penta_2', 'rota_2',
            'opv_3', 'pcv_3', 'penta_3', 'measles_1', 'measles_2'
        ]) AS dose,
        born_on + unnest([0, 42, 42, 42, 42, 70, 70, 70, 70, 98, 98, 98, 274, 548]) AS due_date
    FROM newest_clients c
    WHERE zeir_id IS NOT NULL AND DATE '2019-06-30' - born_on < 1826 AND death_date IS NULL
        AND (json ->> '$.attributes.inactive') IS DISTINCT FROM 'true'
        AND (json ->> '$.attributes.lost_to_follow_up') IS DISTINCT FROM 'true'
        AND NOT EXISTS (SELECT 1 FROM parsed_documents d WHERE d.kind = 'death' AND d.base_entity_id = c.base_entity_id)
),
received AS (SELECT base_entity_id, replace(dose, 'mr_', 'measles_') AS dose FROM documented_doses)
SELECT base_entity_id, dose, zeir_id, home_facility, due_date, (DATE '2019-06-30' - due_date)::INTEGER AS days_overdue
FROM due ANTI JOIN received USING (base_entity_id, dose)
WHERE days_overdue > 28
