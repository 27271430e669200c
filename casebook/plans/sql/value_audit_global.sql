-- Distinct laboratory values across lab columns with cell counts and the columns they occur in.
SELECT clean_value, count(*) AS n, array_to_string(list_sort(list_distinct(list(original_column))), ' | ') AS columns FROM (
  SELECT 'sm_0_result' AS original_column, nullif(trim(regexp_replace(lower(sm_0_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
UNION ALL
  SELECT 'sm_2_result' AS original_column, nullif(trim(regexp_replace(lower(sm_2_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
UNION ALL
  SELECT 'sm_5_result' AS original_column, nullif(trim(regexp_replace(lower(sm_5_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
UNION ALL
  SELECT 'sm_6_result' AS original_column, nullif(trim(regexp_replace(lower(sm_6_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
UNION ALL
  SELECT 'sm_8_result' AS original_column, nullif(trim(regexp_replace(lower(sm_8_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
UNION ALL
  SELECT 'sm_0_result_2023' AS original_column, nullif(trim(regexp_replace(lower(sm_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
UNION ALL
  SELECT 'sm_2_result_2023' AS original_column, nullif(trim(regexp_replace(lower(sm_2_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
UNION ALL
  SELECT 'sm_5_result_2023' AS original_column, nullif(trim(regexp_replace(lower(sm_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
UNION ALL
  SELECT 'sm_end_result_2023' AS original_column, nullif(trim(regexp_replace(lower(sm_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
UNION ALL
  SELECT 'gx_0_result_2023' AS original_column, nullif(trim(regexp_replace(lower(gx_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
UNION ALL
  SELECT 'c_0_result_2023' AS original_column, nullif(trim(regexp_replace(lower(c_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
UNION ALL
  SELECT 'c_2_result_2023' AS original_column, nullif(trim(regexp_replace(lower(c_2_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
UNION ALL
  SELECT 'c_5_result_2023' AS original_column, nullif(trim(regexp_replace(lower(c_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
UNION ALL
  SELECT 'c_end_result_2023' AS original_column, nullif(trim(regexp_replace(lower(c_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
) WHERE clean_value IS NOT NULL GROUP BY 1
