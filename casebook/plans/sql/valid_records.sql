-- Register lines that are not dividers, with the year as an integer.
SELECT src_row, CASE WHEN regexp_full_match(y, '[0-9]{1,9}') THEN CAST(y AS INTEGER) END AS reg_year
FROM (SELECT src_row, regexp_replace(reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS y, name, tb_no FROM case_register)
WHERE (nullif(trim(regexp_replace(lower(name), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AND (nullif(trim(regexp_replace(lower(tb_no), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL)
