-- Normalised join keys for address and treatment unit.
SELECT src_row, nullif(trim(regexp_replace(lower(address), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS address_norm, nullif(trim(regexp_replace(lower(treatment_unit), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS unit_norm
FROM case_register
