-- uses: event_view, client_view, event_header_views, event_obs_views
WITH views (kind, name) AS (VALUES
    ('birth', 'birth_event'), ('vaccination', 'vaccination'), ('growth', 'growth_monitoring'),
    ('service', 'recurring_service'), ('death', 'death_event'), ('aefi', 'aefi_event')
)
SELECT 'event' AS view_name, count(*) AS row_count FROM event_view
UNION ALL SELECT 'client', count(*) FROM client_view
UNION ALL SELECT name, (SELECT count(*) FROM event_header_views h WHERE h.kind = views.kind) FROM views
UNION ALL SELECT name || '_obs', (SELECT count(*) FROM event_obs_views o WHERE o.kind = views.kind) FROM views
