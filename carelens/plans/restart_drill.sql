-- uses: visit_report, birth_register, stock_report
SELECT 'visit_report' AS report, 'facility_encounter_report_30_06_2019' AS export_name,
    count(*) AS row_count, 37 AS column_count
FROM visit_report
UNION ALL SELECT 'birth_register', 'facility_registration_report_30_06_2019', count(*), 14 FROM birth_register
UNION ALL SELECT 'stock_report', 'facility_stock_activity', count(*), 8 FROM stock_report
