-- uses: client_view, newest_clients
SELECT base_entity_id, client_id, version AS server_version, zeir_id, first_name, last_name, gender,
    born_on AS birth_date, mother,
    (SELECT count(*) FROM client_view v WHERE v.base_entity_id = c.base_entity_id) AS versions
FROM newest_clients c
