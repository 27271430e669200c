-- Register sex coded male, female or unclassified; blank gives NULL.
SELECT src_row,
       CASE WHEN s IS NULL OR s = '' THEN NULL
            WHEN s IN ('m', 'male', 'mn') THEN 'male'
            WHEN s IN ('f', 'female') THEN 'female'
            ELSE 'unclassified' END AS sex_clean
FROM (SELECT src_row, lower(regexp_replace(sex, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS s FROM case_register)
