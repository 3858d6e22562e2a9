-- uses: activity_report
SELECT location_id, date_trunc('month', encounter_date)::DATE AS month,
    count(*) AS visits, count(DISTINCT patient_id) AS children,
    count(coalesce(lt_12_months_male, lt_12_months_female)) AS under_1,
    count(coalesce(btwn_12_59_months_male, btwn_12_59_months_female)) AS aged_1_to_4,
    count(*) FILTER (from_outside_catchment_area = 1) AS outside_catchment,
    count(coalesce(weighed_0_23_months, weighed_24_59_months)) AS weighed,
    count(coalesce(no_weight_gain_0_23_months, no_weight_gain_24_59_months)) AS no_weight_gain,
    count(bcg_dose_lt_1yr) AS bcg, count(opv_dose_3) AS opv_3, count(pentavalent_dose_1) AS pentavalent_1,
    count(pentavalent_dose_3) AS pentavalent_3, count(measles_mr_dose_1) AS measles_1
FROM activity_report
GROUP BY ALL
