-- Missingness, completeness, lengths, empty, white-space-only and distinct counts of every text column.
SELECT 'workbook' AS column_name, count(*) FILTER (WHERE workbook IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE workbook IS NULL) / count(*) AS complete_rate, CAST(min(length(workbook)) AS INTEGER) AS min_length, CAST(max(length(workbook)) AS INTEGER) AS max_length, count(*) FILTER (WHERE workbook = '') AS n_empty, count(*) FILTER (WHERE workbook <> '' AND regexp_replace(workbook, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT workbook) AS n_unique FROM case_register
UNION ALL
SELECT 'reg_year' AS column_name, count(*) FILTER (WHERE reg_year IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE reg_year IS NULL) / count(*) AS complete_rate, CAST(min(length(reg_year)) AS INTEGER) AS min_length, CAST(max(length(reg_year)) AS INTEGER) AS max_length, count(*) FILTER (WHERE reg_year = '') AS n_empty, count(*) FILTER (WHERE reg_year <> '' AND regexp_replace(reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT reg_year) AS n_unique FROM case_register
UNION ALL
SELECT 'tb_no' AS column_name, count(*) FILTER (WHERE tb_no IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE tb_no IS NULL) / count(*) AS complete_rate, CAST(min(length(tb_no)) AS INTEGER) AS min_length, CAST(max(length(tb_no)) AS INTEGER) AS max_length, count(*) FILTER (WHERE tb_no = '') AS n_empty, count(*) FILTER (WHERE tb_no <> '' AND regexp_replace(tb_no, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT tb_no) AS n_unique FROM case_register
UNION ALL
SELECT 'month_ref' AS column_name, count(*) FILTER (WHERE month_ref IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE month_ref IS NULL) / count(*) AS complete_rate, CAST(min(length(month_ref)) AS INTEGER) AS min_length, CAST(max(length(month_ref)) AS INTEGER) AS max_length, count(*) FILTER (WHERE month_ref = '') AS n_empty, count(*) FILTER (WHERE month_ref <> '' AND regexp_replace(month_ref, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT month_ref) AS n_unique FROM case_register
UNION ALL
SELECT 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE name IS NULL) / count(*) AS complete_rate, CAST(min(length(name)) AS INTEGER) AS min_length, CAST(max(length(name)) AS INTEGER) AS max_length, count(*) FILTER (WHERE name = '') AS n_empty, count(*) FILTER (WHERE name <> '' AND regexp_replace(name, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT name) AS n_unique FROM case_register
UNION ALL
SELECT 'sex' AS column_name, count(*) FILTER (WHERE sex IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE sex IS NULL) / count(*) AS complete_rate, CAST(min(length(sex)) AS INTEGER) AS min_length, CAST(max(length(sex)) AS INTEGER) AS max_length, count(*) FILTER (WHERE sex = '') AS n_empty, count(*) FILTER (WHERE sex <> '' AND regexp_replace(sex, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT sex) AS n_unique FROM case_register
UNION ALL
SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE age IS NULL) / count(*) AS complete_rate, CAST(min(length(age)) AS INTEGER) AS min_length, CAST(max(length(age)) AS INTEGER) AS max_length, count(*) FILTER (WHERE age = '') AS n_empty, count(*) FILTER (WHERE age <> '' AND regexp_replace(age, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT age) AS n_unique FROM case_register
UNION ALL
SELECT 'date_registered' AS column_name, count(*) FILTER (WHERE date_registered IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE date_registered IS NULL) / count(*) AS complete_rate, CAST(min(length(date_registered)) AS INTEGER) AS min_length, CAST(max(length(date_registered)) AS INTEGER) AS max_length, count(*) FILTER (WHERE date_registered = '') AS n_empty, count(*) FILTER (WHERE date_registered <> '' AND regexp_replace(date_registered, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT date_registered) AS n_unique FROM case_register
UNION ALL
SELECT 'date_started' AS column_name, count(*) FILTER (WHERE date_started IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE date_started IS NULL) / count(*) AS complete_rate, CAST(min(length(date_started)) AS INTEGER) AS min_length, CAST(max(length(date_started)) AS INTEGER) AS max_length, count(*) FILTER (WHERE date_started = '') AS n_empty, count(*) FILTER (WHERE date_started <> '' AND regexp_replace(date_started, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT date_started) AS n_unique FROM case_register
UNION ALL
SELECT 'address' AS column_name, count(*) FILTER (WHERE address IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE address IS NULL) / count(*) AS complete_rate, CAST(min(length(address)) AS INTEGER) AS min_length, CAST(max(length(address)) AS INTEGER) AS max_length, count(*) FILTER (WHERE address = '') AS n_empty, count(*) FILTER (WHERE address <> '' AND regexp_replace(address, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT address) AS n_unique FROM case_register
UNION ALL
SELECT 'treatment_unit' AS column_name, count(*) FILTER (WHERE treatment_unit IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE treatment_unit IS NULL) / count(*) AS complete_rate, CAST(min(length(treatment_unit)) AS INTEGER) AS min_length, CAST(max(length(treatment_unit)) AS INTEGER) AS max_length, count(*) FILTER (WHERE treatment_unit = '') AS n_empty, count(*) FILTER (WHERE treatment_unit <> '' AND regexp_replace(treatment_unit, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT treatment_unit) AS n_unique FROM case_register
UNION ALL
SELECT 'card_location_2018' AS column_name, count(*) FILTER (WHERE card_location_2018 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE card_location_2018 IS NULL) / count(*) AS complete_rate, CAST(min(length(card_location_2018)) AS INTEGER) AS min_length, CAST(max(length(card_location_2018)) AS INTEGER) AS max_length, count(*) FILTER (WHERE card_location_2018 = '') AS n_empty, count(*) FILTER (WHERE card_location_2018 <> '' AND regexp_replace(card_location_2018, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT card_location_2018) AS n_unique FROM case_register
UNION ALL
SELECT 'disease_site' AS column_name, count(*) FILTER (WHERE disease_site IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE disease_site IS NULL) / count(*) AS complete_rate, CAST(min(length(disease_site)) AS INTEGER) AS min_length, CAST(max(length(disease_site)) AS INTEGER) AS max_length, count(*) FILTER (WHERE disease_site = '') AS n_empty, count(*) FILTER (WHERE disease_site <> '' AND regexp_replace(disease_site, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT disease_site) AS n_unique FROM case_register
UNION ALL
SELECT 'disease_site_pulm_2018' AS column_name, count(*) FILTER (WHERE disease_site_pulm_2018 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE disease_site_pulm_2018 IS NULL) / count(*) AS complete_rate, CAST(min(length(disease_site_pulm_2018)) AS INTEGER) AS min_length, CAST(max(length(disease_site_pulm_2018)) AS INTEGER) AS max_length, count(*) FILTER (WHERE disease_site_pulm_2018 = '') AS n_empty, count(*) FILTER (WHERE disease_site_pulm_2018 <> '' AND regexp_replace(disease_site_pulm_2018, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT disease_site_pulm_2018) AS n_unique FROM case_register
UNION ALL
SELECT 'disease_site_ep_2018' AS column_name, count(*) FILTER (WHERE disease_site_ep_2018 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE disease_site_ep_2018 IS NULL) / count(*) AS complete_rate, CAST(min(length(disease_site_ep_2018)) AS INTEGER) AS min_length, CAST(max(length(disease_site_ep_2018)) AS INTEGER) AS max_length, count(*) FILTER (WHERE disease_site_ep_2018 = '') AS n_empty, count(*) FILTER (WHERE disease_site_ep_2018 <> '' AND regexp_replace(disease_site_ep_2018, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT disease_site_ep_2018) AS n_unique FROM case_register
UNION ALL
SELECT 'disease_site_bc_2017' AS column_name, count(*) FILTER (WHERE disease_site_bc_2017 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE disease_site_bc_2017 IS NULL) / count(*) AS complete_rate, CAST(min(length(disease_site_bc_2017)) AS INTEGER) AS min_length, CAST(max(length(disease_site_bc_2017)) AS INTEGER) AS max_length, count(*) FILTER (WHERE disease_site_bc_2017 = '') AS n_empty, count(*) FILTER (WHERE disease_site_bc_2017 <> '' AND regexp_replace(disease_site_bc_2017, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT disease_site_bc_2017) AS n_unique FROM case_register
UNION ALL
SELECT 'disease_site_cd_2017' AS column_name, count(*) FILTER (WHERE disease_site_cd_2017 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE disease_site_cd_2017 IS NULL) / count(*) AS complete_rate, CAST(min(length(disease_site_cd_2017)) AS INTEGER) AS min_length, CAST(max(length(disease_site_cd_2017)) AS INTEGER) AS max_length, count(*) FILTER (WHERE disease_site_cd_2017 = '') AS n_empty, count(*) FILTER (WHERE disease_site_cd_2017 <> '' AND regexp_replace(disease_site_cd_2017, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT disease_site_cd_2017) AS n_unique FROM case_register
UNION ALL
SELECT 'cat_new' AS column_name, count(*) FILTER (WHERE cat_new IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE cat_new IS NULL) / count(*) AS complete_rate, CAST(min(length(cat_new)) AS INTEGER) AS min_length, CAST(max(length(cat_new)) AS INTEGER) AS max_length, count(*) FILTER (WHERE cat_new = '') AS n_empty, count(*) FILTER (WHERE cat_new <> '' AND regexp_replace(cat_new, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT cat_new) AS n_unique FROM case_register
UNION ALL
SELECT 'cat_relapse' AS column_name, count(*) FILTER (WHERE cat_relapse IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE cat_relapse IS NULL) / count(*) AS complete_rate, CAST(min(length(cat_relapse)) AS INTEGER) AS min_length, CAST(max(length(cat_relapse)) AS INTEGER) AS max_length, count(*) FILTER (WHERE cat_relapse = '') AS n_empty, count(*) FILTER (WHERE cat_relapse <> '' AND regexp_replace(cat_relapse, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT cat_relapse) AS n_unique FROM case_register
UNION ALL
SELECT 'cat_other' AS column_name, count(*) FILTER (WHERE cat_other IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE cat_other IS NULL) / count(*) AS complete_rate, CAST(min(length(cat_other)) AS INTEGER) AS min_length, CAST(max(length(cat_other)) AS INTEGER) AS max_length, count(*) FILTER (WHERE cat_other = '') AS n_empty, count(*) FILTER (WHERE cat_other <> '' AND regexp_replace(cat_other, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT cat_other) AS n_unique FROM case_register
UNION ALL
SELECT 'sm_0_result' AS column_name, count(*) FILTER (WHERE sm_0_result IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE sm_0_result IS NULL) / count(*) AS complete_rate, CAST(min(length(sm_0_result)) AS INTEGER) AS min_length, CAST(max(length(sm_0_result)) AS INTEGER) AS max_length, count(*) FILTER (WHERE sm_0_result = '') AS n_empty, count(*) FILTER (WHERE sm_0_result <> '' AND regexp_replace(sm_0_result, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT sm_0_result) AS n_unique FROM case_register
UNION ALL
SELECT 'sm_2_result' AS column_name, count(*) FILTER (WHERE sm_2_result IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE sm_2_result IS NULL) / count(*) AS complete_rate, CAST(min(length(sm_2_result)) AS INTEGER) AS min_length, CAST(max(length(sm_2_result)) AS INTEGER) AS max_length, count(*) FILTER (WHERE sm_2_result = '') AS n_empty, count(*) FILTER (WHERE sm_2_result <> '' AND regexp_replace(sm_2_result, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT sm_2_result) AS n_unique FROM case_register
UNION ALL
SELECT 'sm_5_result' AS column_name, count(*) FILTER (WHERE sm_5_result IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE sm_5_result IS NULL) / count(*) AS complete_rate, CAST(min(length(sm_5_result)) AS INTEGER) AS min_length, CAST(max(length(sm_5_result)) AS INTEGER) AS max_length, count(*) FILTER (WHERE sm_5_result = '') AS n_empty, count(*) FILTER (WHERE sm_5_result <> '' AND regexp_replace(sm_5_result, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT sm_5_result) AS n_unique FROM case_register
UNION ALL
SELECT 'sm_6_result' AS column_name, count(*) FILTER (WHERE sm_6_result IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE sm_6_result IS NULL) / count(*) AS complete_rate, CAST(min(length(sm_6_result)) AS INTEGER) AS min_length, CAST(max(length(sm_6_result)) AS INTEGER) AS max_length, count(*) FILTER (WHERE sm_6_result = '') AS n_empty, count(*) FILTER (WHERE sm_6_result <> '' AND regexp_replace(sm_6_result, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT sm_6_result) AS n_unique FROM case_register
UNION ALL
SELECT 'sm_8_result' AS column_name, count(*) FILTER (WHERE sm_8_result IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE sm_8_result IS NULL) / count(*) AS complete_rate, CAST(min(length(sm_8_result)) AS INTEGER) AS min_length, CAST(max(length(sm_8_result)) AS INTEGER) AS max_length, count(*) FILTER (WHERE sm_8_result = '') AS n_empty, count(*) FILTER (WHERE sm_8_result <> '' AND regexp_replace(sm_8_result, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT sm_8_result) AS n_unique FROM case_register
UNION ALL
SELECT 'sm_0_result_2023' AS column_name, count(*) FILTER (WHERE sm_0_result_2023 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE sm_0_result_2023 IS NULL) / count(*) AS complete_rate, CAST(min(length(sm_0_result_2023)) AS INTEGER) AS min_length, CAST(max(length(sm_0_result_2023)) AS INTEGER) AS max_length, count(*) FILTER (WHERE sm_0_result_2023 = '') AS n_empty, count(*) FILTER (WHERE sm_0_result_2023 <> '' AND regexp_replace(sm_0_result_2023, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT sm_0_result_2023) AS n_unique FROM case_register
UNION ALL
SELECT 'sm_2_result_2023' AS column_name, count(*) FILTER (WHERE sm_2_result_2023 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE sm_2_result_2023 IS NULL) / count(*) AS complete_rate, CAST(min(length(sm_2_result_2023)) AS INTEGER) AS min_length, CAST(max(length(sm_2_result_2023)) AS INTEGER) AS max_length, count(*) FILTER (WHERE sm_2_result_2023 = '') AS n_empty, count(*) FILTER (WHERE sm_2_result_2023 <> '' AND regexp_replace(sm_2_result_2023, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT sm_2_result_2023) AS n_unique FROM case_register
UNION ALL
SELECT 'sm_5_result_2023' AS column_name, count(*) FILTER (WHERE sm_5_result_2023 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE sm_5_result_2023 IS NULL) / count(*) AS complete_rate, CAST(min(length(sm_5_result_2023)) AS INTEGER) AS min_length, CAST(max(length(sm_5_result_2023)) AS INTEGER) AS max_length, count(*) FILTER (WHERE sm_5_result_2023 = '') AS n_empty, count(*) FILTER (WHERE sm_5_result_2023 <> '' AND regexp_replace(sm_5_result_2023, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT sm_5_result_2023) AS n_unique FROM case_register
UNION ALL
SELECT 'sm_end_result_2023' AS column_name, count(*) FILTER (WHERE sm_end_result_2023 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE sm_end_result_2023 IS NULL) / count(*) AS complete_rate, CAST(min(length(sm_end_result_2023)) AS INTEGER) AS min_length, CAST(max(length(sm_end_result_2023)) AS INTEGER) AS max_length, count(*) FILTER (WHERE sm_end_result_2023 = '') AS n_empty, count(*) FILTER (WHERE sm_end_result_2023 <> '' AND regexp_replace(sm_end_result_2023, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT sm_end_result_2023) AS n_unique FROM case_register
UNION ALL
SELECT 'gx_0_result_2023' AS column_name, count(*) FILTER (WHERE gx_0_result_2023 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE gx_0_result_2023 IS NULL) / count(*) AS complete_rate, CAST(min(length(gx_0_result_2023)) AS INTEGER) AS min_length, CAST(max(length(gx_0_result_2023)) AS INTEGER) AS max_length, count(*) FILTER (WHERE gx_0_result_2023 = '') AS n_empty, count(*) FILTER (WHERE gx_0_result_2023 <> '' AND regexp_replace(gx_0_result_2023, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT gx_0_result_2023) AS n_unique FROM case_register
UNION ALL
SELECT 'c_0_result_2023' AS column_name, count(*) FILTER (WHERE c_0_result_2023 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE c_0_result_2023 IS NULL) / count(*) AS complete_rate, CAST(min(length(c_0_result_2023)) AS INTEGER) AS min_length, CAST(max(length(c_0_result_2023)) AS INTEGER) AS max_length, count(*) FILTER (WHERE c_0_result_2023 = '') AS n_empty, count(*) FILTER (WHERE c_0_result_2023 <> '' AND regexp_replace(c_0_result_2023, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT c_0_result_2023) AS n_unique FROM case_register
UNION ALL
SELECT 'c_2_result_2023' AS column_name, count(*) FILTER (WHERE c_2_result_2023 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE c_2_result_2023 IS NULL) / count(*) AS complete_rate, CAST(min(length(c_2_result_2023)) AS INTEGER) AS min_length, CAST(max(length(c_2_result_2023)) AS INTEGER) AS max_length, count(*) FILTER (WHERE c_2_result_2023 = '') AS n_empty, count(*) FILTER (WHERE c_2_result_2023 <> '' AND regexp_replace(c_2_result_2023, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT c_2_result_2023) AS n_unique FROM case_register
UNION ALL
SELECT 'c_5_result_2023' AS column_name, count(*) FILTER (WHERE c_5_result_2023 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE c_5_result_2023 IS NULL) / count(*) AS complete_rate, CAST(min(length(c_5_result_2023)) AS INTEGER) AS min_length, CAST(max(length(c_5_result_2023)) AS INTEGER) AS max_length, count(*) FILTER (WHERE c_5_result_2023 = '') AS n_empty, count(*) FILTER (WHERE c_5_result_2023 <> '' AND regexp_replace(c_5_result_2023, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT c_5_result_2023) AS n_unique FROM case_register
UNION ALL
SELECT 'c_end_result_2023' AS column_name, count(*) FILTER (WHERE c_end_result_2023 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE c_end_result_2023 IS NULL) / count(*) AS complete_rate, CAST(min(length(c_end_result_2023)) AS INTEGER) AS min_length, CAST(max(length(c_end_result_2023)) AS INTEGER) AS max_length, count(*) FILTER (WHERE c_end_result_2023 = '') AS n_empty, count(*) FILTER (WHERE c_end_result_2023 <> '' AND regexp_replace(c_end_result_2023, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT c_end_result_2023) AS n_unique FROM case_register
UNION ALL
SELECT 'drtb_status_2018' AS column_name, count(*) FILTER (WHERE drtb_status_2018 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE drtb_status_2018 IS NULL) / count(*) AS complete_rate, CAST(min(length(drtb_status_2018)) AS INTEGER) AS min_length, CAST(max(length(drtb_status_2018)) AS INTEGER) AS max_length, count(*) FILTER (WHERE drtb_status_2018 = '') AS n_empty, count(*) FILTER (WHERE drtb_status_2018 <> '' AND regexp_replace(drtb_status_2018, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT drtb_status_2018) AS n_unique FROM case_register
UNION ALL
SELECT 'regimen' AS column_name, count(*) FILTER (WHERE regimen IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE regimen IS NULL) / count(*) AS complete_rate, CAST(min(length(regimen)) AS INTEGER) AS min_length, CAST(max(length(regimen)) AS INTEGER) AS max_length, count(*) FILTER (WHERE regimen = '') AS n_empty, count(*) FILTER (WHERE regimen <> '' AND regexp_replace(regimen, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT regimen) AS n_unique FROM case_register
UNION ALL
SELECT 'outcome_cured' AS column_name, count(*) FILTER (WHERE outcome_cured IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE outcome_cured IS NULL) / count(*) AS complete_rate, CAST(min(length(outcome_cured)) AS INTEGER) AS min_length, CAST(max(length(outcome_cured)) AS INTEGER) AS max_length, count(*) FILTER (WHERE outcome_cured = '') AS n_empty, count(*) FILTER (WHERE outcome_cured <> '' AND regexp_replace(outcome_cured, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT outcome_cured) AS n_unique FROM case_register
UNION ALL
SELECT 'outcome_complete' AS column_name, count(*) FILTER (WHERE outcome_complete IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE outcome_complete IS NULL) / count(*) AS complete_rate, CAST(min(length(outcome_complete)) AS INTEGER) AS min_length, CAST(max(length(outcome_complete)) AS INTEGER) AS max_length, count(*) FILTER (WHERE outcome_complete = '') AS n_empty, count(*) FILTER (WHERE outcome_complete <> '' AND regexp_replace(outcome_complete, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT outcome_complete) AS n_unique FROM case_register
UNION ALL
SELECT 'outcome_failure' AS column_name, count(*) FILTER (WHERE outcome_failure IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE outcome_failure IS NULL) / count(*) AS complete_rate, CAST(min(length(outcome_failure)) AS INTEGER) AS min_length, CAST(max(length(outcome_failure)) AS INTEGER) AS max_length, count(*) FILTER (WHERE outcome_failure = '') AS n_empty, count(*) FILTER (WHERE outcome_failure <> '' AND regexp_replace(outcome_failure, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT outcome_failure) AS n_unique FROM case_register
UNION ALL
SELECT 'outcome_died' AS column_name, count(*) FILTER (WHERE outcome_died IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE outcome_died IS NULL) / count(*) AS complete_rate, CAST(min(length(outcome_died)) AS INTEGER) AS min_length, CAST(max(length(outcome_died)) AS INTEGER) AS max_length, count(*) FILTER (WHERE outcome_died = '') AS n_empty, count(*) FILTER (WHERE outcome_died <> '' AND regexp_replace(outcome_died, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT outcome_died) AS n_unique FROM case_register
UNION ALL
SELECT 'outcome_ltfu' AS column_name, count(*) FILTER (WHERE outcome_ltfu IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE outcome_ltfu IS NULL) / count(*) AS complete_rate, CAST(min(length(outcome_ltfu)) AS INTEGER) AS min_length, CAST(max(length(outcome_ltfu)) AS INTEGER) AS max_length, count(*) FILTER (WHERE outcome_ltfu = '') AS n_empty, count(*) FILTER (WHERE outcome_ltfu <> '' AND regexp_replace(outcome_ltfu, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT outcome_ltfu) AS n_unique FROM case_register
UNION ALL
SELECT 'outcome_tf_out' AS column_name, count(*) FILTER (WHERE outcome_tf_out IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE outcome_tf_out IS NULL) / count(*) AS complete_rate, CAST(min(length(outcome_tf_out)) AS INTEGER) AS min_length, CAST(max(length(outcome_tf_out)) AS INTEGER) AS max_length, count(*) FILTER (WHERE outcome_tf_out = '') AS n_empty, count(*) FILTER (WHERE outcome_tf_out <> '' AND regexp_replace(outcome_tf_out, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT outcome_tf_out) AS n_unique FROM case_register
UNION ALL
SELECT 'outcome_not_evaluated_2017' AS column_name, count(*) FILTER (WHERE outcome_not_evaluated_2017 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE outcome_not_evaluated_2017 IS NULL) / count(*) AS complete_rate, CAST(min(length(outcome_not_evaluated_2017)) AS INTEGER) AS min_length, CAST(max(length(outcome_not_evaluated_2017)) AS INTEGER) AS max_length, count(*) FILTER (WHERE outcome_not_evaluated_2017 = '') AS n_empty, count(*) FILTER (WHERE outcome_not_evaluated_2017 <> '' AND regexp_replace(outcome_not_evaluated_2017, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT outcome_not_evaluated_2017) AS n_unique FROM case_register
UNION ALL
SELECT 'outcome_sld_2018' AS column_name, count(*) FILTER (WHERE outcome_sld_2018 IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE outcome_sld_2018 IS NULL) / count(*) AS complete_rate, CAST(min(length(outcome_sld_2018)) AS INTEGER) AS min_length, CAST(max(length(outcome_sld_2018)) AS INTEGER) AS max_length, count(*) FILTER (WHERE outcome_sld_2018 = '') AS n_empty, count(*) FILTER (WHERE outcome_sld_2018 <> '' AND regexp_replace(outcome_sld_2018, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT outcome_sld_2018) AS n_unique FROM case_register
UNION ALL
SELECT 'remarks' AS column_name, count(*) FILTER (WHERE remarks IS NULL) AS n_missing, 1 - count(*) FILTER (WHERE remarks IS NULL) / count(*) AS complete_rate, CAST(min(length(remarks)) AS INTEGER) AS min_length, CAST(max(length(remarks)) AS INTEGER) AS max_length, count(*) FILTER (WHERE remarks = '') AS n_empty, count(*) FILTER (WHERE remarks <> '' AND regexp_replace(remarks, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '') AS n_whitespace, count(DISTINCT remarks) AS n_unique FROM case_register
