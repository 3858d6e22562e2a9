-- Per child, the newest answer to each field of the birth form.
-- uses: document_answers
WITH newest AS (
    SELECT * FROM document_answers
    WHERE kind = 'birth'
    QUALIFY row_number() OVER (PARTITION BY base_entity_id, field ORDER BY recency DESC, answer_index DESC) = 1
)
SELECT base_entity_id,
    max(value) FILTER (field = 'First_Health_Facility_Contact') AS first_contact,
    max(value) FILTER (field = 'Birth_Weight') AS birth_weight,
    try_cast(regexp_extract(max(value) FILTER (field = 'Place_Birth'), '^(\d+)A', 1) AS BIGINT) AS place_concept,
    max(value) FILTER (field = 'Birth_Facility_Name') AS facility,
    max(value) FILTER (field = 'Birth_Facility_Name_Other') AS other_facility,
    max(value) FILTER (field = 'Home_Facility') AS home_facility,
    max(if(value = rpad('703', 36, 'A'), 'YES', 'NO')) FILTER (field = 'PMTCT_Status' AND value IS NOT NULL) AS hiv
FROM newest
GROUP BY base_entity_id
