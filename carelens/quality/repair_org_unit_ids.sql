SELECT *, old_uid IS DISTINCT FROM new_uid AS repaired, count(new_uid) OVER (PARTITION BY new_uid) > 1 AS collides
FROM (SELECT location_id, org_unit_uid AS old_uid, replace(org_unit_uid, '/', '7') AS new_uid FROM locations)
