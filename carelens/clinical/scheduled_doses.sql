-- The 19 doses with their concepts, form fields and stock types.
SELECT *, vaccine || '_' || number AS dose, if(dose = 'bcg_1', 'bcg', dose) AS field
FROM (
    SELECT vaccine, concept_id, stock_type, unnest(range(low, high + 1)) AS number
    FROM (VALUES
        ('bcg', 886, '1', 1, 2), ('opv', 783, '2', 0, 4), ('pcv', 162342, '4', 1, 3), ('penta', 1685, '3', 1, 3),
        ('rota', 159698, '5', 1, 2), ('measles', 36, '6', 1, 2), ('mr', 162586, '6', 1, 2)
    ) AS vaccines (vaccine, concept_id, stock_type, low, high)
)
