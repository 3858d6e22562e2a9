-- uses: parsed_documents
SELECT doc_id AS client_id, json ->> 'serverVersion' AS server_version, base_entity_id, date_created,
    json ->> '$.identifiers.ZEIR_ID' AS zeir_id,
    json ->> '$.identifiers."EPI ID"' AS epi_id,
    json ->> '$.identifiers."Program Client ID"' AS program_client_id,
    json ->> '$.identifiers.M_ZEIR_ID' AS m_zeir_id,
    json ->> 'firstName' AS first_name, json ->> 'middleName' AS middle_name, json ->> 'lastName' AS last_name,
    json ->> 'gender' AS gender, json ->> 'birthdate' AS birth_date, json ->> 'deathdate' AS death_date,
    json ->> '$.addresses[0].addressFields.address3' AS health_facility,
    json ->> '$.addresses[0].addressFields.address2' AS residential_address,
    json ->> '$.attributes.Home_Facility' AS home_facility,
    json ->> '$.relationships.mother[0]' AS mother
FROM parsed_documents
WHERE type = 'Client'
