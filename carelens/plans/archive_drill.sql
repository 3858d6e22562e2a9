-- uses: visit_report, birth_register
SELECT table_name, unnest([DATE '2019-06-29', DATE '2019-06-30']) AS run_date, row_count, children
FROM (
    SELECT 'facility_encounters', count(*), count(DISTINCT zeir_id) FROM visit_report
    UNION ALL SELECT 'birth_registration', count(*), count(DISTINCT zeir_id) FROM birth_register
) AS reports (table_name, row_count, children)
