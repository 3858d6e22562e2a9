SELECT v.uuid AS village_id, v.name AS village_name, w.uuid AS ward_id, w.name AS ward_name,
    d.uuid AS district_id, d.name AS district_name, p.uuid AS province_id, p.name AS province_name
FROM locations v
LEFT JOIN locations w ON w.location_id = v.parent_location
LEFT JOIN locations d ON d.location_id = w.parent_location
LEFT JOIN locations p ON p.location_id = d.parent_location
WHERE list_contains(v.tag_ids, 2)
