-- Distinct place values per source column with counts and the first raw spelling.
SELECT original_column, clean_value, count(*) AS n, arg_min(raw_value, src_row) AS raw_value FROM (
  SELECT src_row, 'address' AS original_column, address AS raw_value, nullif(trim(regexp_replace(lower(address), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
UNION ALL
  SELECT src_row, 'treatment_unit' AS original_column, treatment_unit AS raw_value, nullif(trim(regexp_replace(lower(treatment_unit), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
) WHERE clean_value IS NOT NULL GROUP BY 1, 2
