-- Lab cells joined into diagnosis, end-of-treatment and all-visit texts, in table column order.
SELECT src_row, nullif(concat_ws(' | ', nullif(trim(regexp_replace(lower(sm_0_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(gx_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')), '') AS bac_dx_blob, nullif(concat_ws(' | ', nullif(trim(regexp_replace(lower(sm_5_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_6_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_8_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')), '') AS bac_eot_blob, nullif(concat_ws(' | ', nullif(trim(regexp_replace(lower(sm_0_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_2_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_5_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_6_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_8_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_2_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(gx_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_2_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')), '') AS bac_all_blob
FROM case_register
