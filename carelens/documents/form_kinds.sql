-- The event types that have a kind, and whether they count under any document type.
SELECT * FROM (VALUES
    ('Birth Registration', 'birth', false),
    ('Vaccination', 'vaccination', true),
    ('Out of Area Service - Vaccination', 'vaccination', true),
    ('Growth Monitoring', 'growth', true),
    ('Out of Area Service - Growth Monitoring', 'growth', true),
    ('Recurring Service', 'service', false),
    ('Death', 'death', false),
    ('AEFI', 'aefi', false)
) AS kinds (event_type, kind, any_type)
