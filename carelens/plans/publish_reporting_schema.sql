-- uses: event_view, client_view, event_header_views, event_obs_views, visit_report, birth_register
WITH views (kind, name) AS (VALUES
    ('birth', 'birth_event'), ('vaccination', 'vaccination'), ('growth', 'growth_monitoring'),
    ('service', 'recurring_service'), ('death', 'death_event'), ('aefi', 'aefi_event')
),
names AS (SELECT 'event' AS table_name UNION ALL SELECT unnest([name, name || '_obs']) FROM views),
event_rows AS (
    SELECT 'event' AS table_name, base_entity_id FROM event_view
    UNION ALL SELECT name, base_entity_id FROM event_header_views JOIN views USING (kind)
    UNION ALL SELECT name || '_obs', base_entity_id FROM event_obs_views JOIN views USING (kind)
)
SELECT table_name, (SELECT count(*) FROM event_rows e WHERE e.table_name = names.table_name) AS row_count,
    (SELECT count(DISTINCT zeir_id) FROM event_rows e JOIN client_view USING (base_entity_id)
        WHERE e.table_name = names.table_name) AS children,
    0::BIGINT AS incomplete_rows
FROM names
UNION ALL SELECT 'client', count(*), count(DISTINCT zeir_id), 0 FROM client_view
UNION ALL SELECT 'birth_registration', count(*), count(DISTINCT zeir_id), 0 FROM birth_register
UNION ALL SELECT 'facility_encounters', count(*), count(DISTINCT zeir_id),
    count(*) FILTER (encounter_date IS NULL OR gender IS NULL)
FROM visit_report
