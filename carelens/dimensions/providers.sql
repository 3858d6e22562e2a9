-- One name per provider id.
SELECT provider_id, provider_name FROM staff
QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY person_id DESC) = 1
