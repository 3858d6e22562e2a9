SELECT count(org_unit_uid) AS units, count(*) FILTER (contains(org_unit_uid, '/')) AS invalid_units FROM locations
