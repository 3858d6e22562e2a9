SELECT m.uuid AS chw_id, m.identifier AS chw_username, n.given_name, n.middle_name, n.family_name, birthdate, gender,
    m.team_name AS team, m.team_uuid AS team_id, m.team_role, l.name AS assigned_location, l.uuid AS location_id
FROM (SELECT *, unnest(names) AS n FROM (SELECT *, unnest(memberships) AS m FROM staff))
JOIN locations l ON l.location_id = m.team_location_id
WHERE n IS NOT NULL AND m.team_role IS NOT NULL
