-- Register columns in which every value is NULL.
SELECT 'src_row' AS column_name FROM case_register HAVING count(src_row) = 0
UNION ALL
SELECT 'workbook' AS column_name FROM case_register HAVING count(workbook) = 0
UNION ALL
SELECT 'reg_year' AS column_name FROM case_register HAVING count(reg_year) = 0
UNION ALL
SELECT 'tb_no' AS column_name FROM case_register HAVING count(tb_no) = 0
UNION ALL
SELECT 'month_ref' AS column_name FROM case_register HAVING count(month_ref) = 0
UNION ALL
SELECT 'name' AS column_name FROM case_register HAVING count(name) = 0
UNION ALL
SELECT 'sex' AS column_name FROM case_register HAVING count(sex) = 0
UNION ALL
SELECT 'age' AS column_name FROM case_register HAVING count(age) = 0
UNION ALL
SELECT 'date_registered' AS column_name FROM case_register HAVING count(date_registered) = 0
UNION ALL
SELECT 'date_started' AS column_name FROM case_register HAVING count(date_started) = 0
UNION ALL
SELECT 'address' AS column_name FROM case_register HAVING count(address) = 0
UNION ALL
SELECT 'treatment_unit' AS column_name FROM case_register HAVING count(treatment_unit) = 0
UNION ALL
SELECT 'card_location_2018' AS column_name FROM case_register HAVING count(card_location_2018) = 0
UNION ALL
SELECT 'disease_site' AS column_name FROM case_register HAVING count(disease_site) = 0
UNION ALL
SELECT 'disease_site_pulm_2018' AS column_name FROM case_register HAVING count(disease_site_pulm_2018) = 0
UNION ALL
SELECT 'disease_site_ep_2018' AS column_name FROM case_register HAVING count(disease_site_ep_2018) = 0
UNION ALL
SELECT 'disease_site_bc_2017' AS column_name FROM case_register HAVING count(disease_site_bc_2017) = 0
UNION ALL
SELECT 'disease_site_cd_2017' AS column_name FROM case_register HAVING count(disease_site_cd_2017) = 0
UNION ALL
SELECT 'cat_new' AS column_name FROM case_register HAVING count(cat_new) = 0
UNION ALL
SELECT 'cat_relapse' AS column_name FROM case_register HAVING count(cat_relapse) = 0
UNION ALL
SELECT 'cat_other' AS column_name FROM case_register HAVING count(cat_other) = 0
UNION ALL
SELECT 'sm_0_result' AS column_name FROM case_register HAVING count(sm_0_result) = 0
UNION ALL
SELECT 'sm_2_result' AS column_name FROM case_register HAVING count(sm_2_result) = 0
UNION ALL
SELECT 'sm_5_result' AS column_name FROM case_register HAVING count(sm_5_result) = 0
UNION ALL
SELECT 'sm_6_result' AS column_name FROM case_register HAVING count(sm_6_result) = 0
UNION ALL
SELECT 'sm_8_result' AS column_name FROM case_register HAVING count(sm_8_result) = 0
UNION ALL
SELECT 'sm_0_result_2023' AS column_name FROM case_register HAVING count(sm_0_result_2023) = 0
UNION ALL
SELECT 'sm_2_result_2023' AS column_name FROM case_register HAVING count(sm_2_result_2023) = 0
UNION ALL
SELECT 'sm_5_result_2023' AS column_name FROM case_register HAVING count(sm_5_result_2023) = 0
UNION ALL
SELECT 'sm_end_result_2023' AS column_name FROM case_register HAVING count(sm_end_result_2023) = 0
UNION ALL
SELECT 'gx_0_result_2023' AS column_name FROM case_register HAVING count(gx_0_result_2023) = 0
UNION ALL
SELECT 'c_0_result_2023' AS column_name FROM case_register HAVING count(c_0_result_2023) = 0
UNION ALL
SELECT 'c_2_result_2023' AS column_name FROM case_register HAVING count(c_2_result_2023) = 0
UNION ALL
SELECT 'c_5_result_2023' AS column_name FROM case_register HAVING count(c_5_result_2023) = 0
UNION ALL
SELECT 'c_end_result_2023' AS column_name FROM case_register HAVING count(c_end_result_2023) = 0
UNION ALL
SELECT 'drtb_status_2018' AS column_name FROM case_register HAVING count(drtb_status_2018) = 0
UNION ALL
SELECT 'regimen' AS column_name FROM case_register HAVING count(regimen) = 0
UNION ALL
SELECT 'outcome_cured' AS column_name FROM case_register HAVING count(outcome_cured) = 0
UNION ALL
SELECT 'outcome_complete' AS column_name FROM case_register HAVING count(outcome_complete) = 0
UNION ALL
SELECT 'outcome_failure' AS column_name FROM case_register HAVING count(outcome_failure) = 0
UNION ALL
SELECT 'outcome_died' AS column_name FROM case_register HAVING count(outcome_died) = 0
UNION ALL
SELECT 'outcome_ltfu' AS column_name FROM case_register HAVING count(outcome_ltfu) = 0
UNION ALL
SELECT 'outcome_tf_out' AS column_name FROM case_register HAVING count(outcome_tf_out) = 0
UNION ALL
SELECT 'outcome_not_evaluated_2017' AS column_name FROM case_register HAVING count(outcome_not_evaluated_2017) = 0
UNION ALL
SELECT 'outcome_sld_2018' AS column_name FROM case_register HAVING count(outcome_sld_2018) = 0
UNION ALL
SELECT 'remarks' AS column_name FROM case_register HAVING count(remarks) = 0
UNION ALL
SELECT 'captured_at' AS column_name FROM case_register HAVING count(captured_at) = 0
