-- uses: newest_clients, documented_doses
WITH cards AS (
    SELECT base_entity_id, map(list(dose), list(day)) AS given
    FROM (SELECT base_entity_id, dose, min(day) AS day FROM documented_doses WHERE day IS NOT NULL GROUP BY ALL)
    GROUP BY base_entity_id
)
SELECT c.base_entity_id, c.zeir_id, c.born_on AS birth_date, m.m_zeir_id AS mother_id,
    given['bcg_1'] AS bcg_1, given['bcg_2'] AS bcg_2,
    given['opv_0'] AS opv_0, given['opv_1'] AS opv_1, given['opv_2'] AS opv_2, given['opv_3'] AS opv_3,
    given['opv_4'] AS opv_4, given['pcv_1'] AS pcv_1, given['pcv_2'] AS pcv_2, given['pcv_3'] AS pcv_3,
    given['penta_1'] AS penta_1, given['penta_2'] AS penta_2, given['penta_3'] AS penta_3,
    given['rota_1'] AS rota_1, given['rota_2'] AS rota_2, given['measles_1'] AS measles_1,
    given['measles_2'] AS measles_2, given['mr_1'] AS mr_1, given['mr_2'] AS mr_2,
    coalesce(cardinality(given), 0)::INTEGER AS doses_received
FROM newest_clients c
LEFT JOIN cards USING (base_entity_id)
LEFT JOIN newest_clients m ON m.base_entity_id = c.mother
WHERE c.zeir_id IS NOT NULL
