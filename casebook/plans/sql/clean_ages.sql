-- Age in whole years from year, week and month notations.
SELECT src_row,
       CAST(CASE WHEN regexp_full_match(a, '[0-9]+') THEN CAST(a AS DOUBLE)
            WHEN regexp_full_match(a, '[0-9]+\s*/\s*52') THEN 1
            WHEN regexp_full_match(a, '[0-9]+\s*/\s*12') THEN ceil(CAST(regexp_extract(a, '^([0-9]+)', 1) AS DOUBLE) / 12)
            WHEN regexp_matches(a, '^[0-9]+\s*m') THEN ceil(CAST(regexp_extract(a, '^([0-9]+)', 1) AS DOUBLE) / 12)
            WHEN regexp_full_match(a, '[0-9]+\+') THEN CAST(regexp_extract(a, '^([0-9]+)', 1) AS DOUBLE)
       END AS DOUBLE) AS age_clean
FROM (SELECT src_row, regexp_replace(age, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS a FROM case_register)
