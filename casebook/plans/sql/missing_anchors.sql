-- Per trimmed year: all lines and lines lacking a name or a number.
SELECT regexp_replace(reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS year, count(*) AS n,
       count(*) FILTER (WHERE NOT (nullif(trim(regexp_replace(lower(name), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) OR NOT (nullif(trim(regexp_replace(lower(tb_no), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL)) AS n_missing
FROM case_register GROUP BY 1
