-- Raw (trimmed year, number as stored) pairs seen more than once.
SELECT regexp_replace(reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS year, tb_no, count(*) AS n
FROM case_register GROUP BY 1, 2 HAVING count(*) > 1
