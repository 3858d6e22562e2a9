-- The recorded doses of active vaccination encounters.
-- uses: recorded_doses
SELECT * FROM recorded_doses WHERE voided = 0 AND encounter_type = 4
