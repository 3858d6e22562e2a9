"""Declared schemas for the input tables. Undeclared columns, including credentials, are never read."""

SCHEMAS = {
    "doc_store": "doc_id string, doc string",
    "obs": """
        obs_id bigint, obs_group_id bigint, encounter_id bigint, person_id bigint, concept_id bigint,
        location_id bigint, obs_datetime timestamp_ntz, date_created timestamp_ntz, value_numeric double,
        value_coded bigint, value_datetime timestamp_ntz, value_text string, value_boolean int
    """,
    "encounters": """
        encounter_id bigint, encounter_type int, patient_id bigint, location_id bigint, provider_id bigint,
        encounter_datetime timestamp_ntz, date_created timestamp_ntz, uuid string, voided int, voided_by int,
        date_voided timestamp_ntz, void_reason string
    """,
    "persons": """
        person_id bigint, uuid string, gender string, birthdate date, voided int, patient_created timestamp_ntz,
        names array<struct<given_name: string, middle_name: string, family_name: string, voided: int>>,
        identifiers array<struct<identifier: string, identifier_type: int, voided: int>>,
        attributes array<struct<attribute_type: int, value: string, creator: int>>,
        addresses array<struct<
            address1: string, address2: string, address3: string, address4: string, address5: string,
            state_province: string, county_district: string, date_created: timestamp_ntz, voided: int>>,
        relatives array<struct<person_a: bigint, relationship: string>>
    """,
    "stock_moves": """
        stock_id string, vaccine_type_id string, transaction_type string, providerid string, to_from string,
        value int, date_created bigint, date_updated bigint, server_version bigint
    """,
    "core_records": """
        record_id bigint, kind string, base_entity_id string, relational_id string, unique_id string,
        mrs_uuid string, first_name string, last_name string, birth_date string, body string
    """,
    "inbox": "message_id bigint, channel string, sent_at timestamp_ntz, body string",
    "photo_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "locations": """
        location_id bigint, name string, parent_location bigint, uuid string, tag_ids array<int>, org_unit_uid string
    """,
    "staff": """
        person_id bigint, username string, provider_id bigint, provider_name string, gender string, birthdate date,
        names array<struct<given_name: string, middle_name: string, family_name: string>>,
        memberships array<struct<
            uuid: string, identifier: string, voided: int, team_name: string, team_uuid: string,
            team_location_id: bigint, team_role: string, location_ids: array<bigint>>>
    """,
    "concept_names": """
        concept_name_id bigint, concept_id bigint, name string, locale string, concept_name_type string,
        date_created timestamp_ntz
    """,
    "name_pool": "name_id bigint, name string",
}

# Source tables of the record system, from which `locations`, `staff` and `concept_names` can be built.
FLAT_SCHEMAS = {
    "location": "location_id bigint, name string, parent_location bigint, uuid string",
    "location_tag_map": "location_id bigint, location_tag_id int",
    "users": "person_id bigint, username string",
    "provider": "provider_id bigint, person_id bigint, name string",
    "person_name": "person_name_id bigint, person_id bigint, given_name string, middle_name string, family_name string",
    "team_member": "team_member_id bigint, person_id bigint, uuid string, identifier string, voided int",
    "member_location": "team_member_id bigint, location_id bigint",
    "concept_name": """
        concept_name_id bigint, concept_id bigint, name string, locale string, concept_name_type string
    """,
}
