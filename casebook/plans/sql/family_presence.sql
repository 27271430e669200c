-- Presence and number of category and outcome marks per line.
SELECT src_row,
       CASE WHEN cat_n > 0 THEN TRUE END AS has_any_cat_data, CAST(nullif(cat_n, 0) AS INTEGER) AS cat_n,
       CASE WHEN outcome_n > 0 THEN TRUE END AS has_any_outcome_data,
       CAST(nullif(outcome_n, 0) AS INTEGER) AS outcome_n
FROM (SELECT src_row, CAST((nullif(trim(regexp_replace(lower(cat_new), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AS INTEGER) + CAST((nullif(trim(regexp_replace(lower(cat_relapse), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AS INTEGER) + CAST((nullif(trim(regexp_replace(lower(cat_other), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AS INTEGER) AS cat_n, CAST((nullif(trim(regexp_replace(lower(outcome_cured), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AS INTEGER) + CAST((nullif(trim(regexp_replace(lower(outcome_complete), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AS INTEGER) + CAST((nullif(trim(regexp_replace(lower(outcome_failure), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AS INTEGER) + CAST((nullif(trim(regexp_replace(lower(outcome_died), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AS INTEGER) + CAST((nullif(trim(regexp_replace(lower(outcome_ltfu), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AS INTEGER) + CAST((nullif(trim(regexp_replace(lower(outcome_tf_out), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AS INTEGER) + CAST((nullif(trim(regexp_replace(lower(outcome_not_evaluated_2017), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AS INTEGER) + CAST((nullif(trim(regexp_replace(lower(outcome_sld_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AS INTEGER) AS outcome_n FROM case_register)
