-- Every person with the list entries that the reports pick.
SELECT *,
    list_filter(identifiers, lambda entry: entry.identifier_type = 17) AS register_ids,
    coalesce(len(register_ids) > 0, false) AS is_child,
    register_ids[-1].identifier AS zeir_id,
    list_filter(attributes, lambda entry: entry.attribute_type = 20) AS cards,
    list_filter(names, lambda entry: entry IS NOT NULL)[-1] AS last_name,
    list_filter(names, lambda entry: entry.voided = 0)[-1] AS active_name,
    list_filter(addresses, lambda entry: entry IS NOT NULL)[-1] AS last_address,
    list_filter(addresses, lambda entry: entry.voided = 0)[-1] AS active_address
FROM persons
