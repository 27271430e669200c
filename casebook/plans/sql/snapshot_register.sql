-- Every register line unchanged, with the year as an integer.
SELECT src_row, CASE WHEN regexp_full_match(regexp_replace(reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '[0-9]{1,9}') THEN CAST(regexp_replace(reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS INTEGER) END AS reg_year_int,
       * EXCLUDE (src_row)
FROM case_register
