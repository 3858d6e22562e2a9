-- One worker per login.
SELECT lower(username) AS login, person_id,
    coalesce(provider_name, if(latest IS NULL, NULL, concat(latest.given_name, ' ', latest.family_name))) AS name
FROM (SELECT *, list_filter(names, lambda entry: entry IS NOT NULL)[-1] AS latest FROM staff)
WHERE username IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(username) ORDER BY person_id DESC) = 1
