-- Sheets named by exactly four ASCII digits, tagged with that year.
SELECT DISTINCT path, sheet, CAST(regexp_replace(sheet, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS INTEGER) AS reg_year
FROM sheet_cells WHERE regexp_full_match(regexp_replace(sheet, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '[0-9]{4}')
