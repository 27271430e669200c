-- Case identifier: trimmed year, '_', first digit run of the number padded to at least 4 digits.
SELECT src_row,
       regexp_replace(reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') || '_' || coalesce(lpad(d, CAST(greatest(length(d), 4) AS INTEGER), '0'), 'NA') AS tb_id
FROM (SELECT src_row, reg_year, nullif(regexp_extract(tb_no, '([0-9]+)', 1), '') AS d FROM case_register)
