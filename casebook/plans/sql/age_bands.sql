-- Ten-year bands up to the oldest age in the register, WHO bands and project bands.
WITH a AS (
  SELECT src_row, CAST(CASE WHEN regexp_full_match(a, '[0-9]+') THEN CAST(a AS DOUBLE)
            WHEN regexp_full_match(a, '[0-9]+\s*/\s*52') THEN 1
            WHEN regexp_full_match(a, '[0-9]+\s*/\s*12') THEN ceil(CAST(regexp_extract(a, '^([0-9]+)', 1) AS DOUBLE) / 12)
            WHEN regexp_matches(a, '^[0-9]+\s*m') THEN ceil(CAST(regexp_extract(a, '^([0-9]+)', 1) AS DOUBLE) / 12)
            WHEN regexp_full_match(a, '[0-9]+\+') THEN CAST(regexp_extract(a, '^([0-9]+)', 1) AS DOUBLE)
       END AS DOUBLE) AS age FROM (SELECT src_row, regexp_replace(age, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS a FROM case_register)
), m AS (SELECT CAST(floor(max(age) / 10) * 10 AS BIGINT) AS top FROM a)
SELECT src_row,
       CASE WHEN age IS NULL THEN NULL WHEN age >= top THEN CAST(top AS VARCHAR) || '+'
            ELSE CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR) || '-' || CAST(CAST(floor(age / 10) * 10 + 9 AS BIGINT) AS VARCHAR) END AS age_group_10yr,
       CASE WHEN age IS NULL THEN NULL WHEN age >= 65 THEN '65+' WHEN age >= 55 AND age < 65 THEN '55-64' WHEN age >= 45 AND age < 55 THEN '45-54' WHEN age >= 35 AND age < 45 THEN '35-44' WHEN age >= 25 AND age < 35 THEN '25-34' WHEN age >= 15 AND age < 25 THEN '15-24' WHEN age >= 5 AND age < 15 THEN '5-14' WHEN age >= 0 AND age < 5 THEN '0-4' ELSE 'unclassified' END AS age_group_who,
       CASE WHEN age IS NULL THEN NULL WHEN age >= 65 THEN '65+' WHEN age >= 55 AND age < 65 THEN '55-64' WHEN age >= 45 AND age < 55 THEN '45-54' WHEN age >= 35 AND age < 45 THEN '35-44' WHEN age >= 25 AND age < 35 THEN '25-34' WHEN age >= 20 AND age < 25 THEN '20-24' WHEN age >= 15 AND age < 20 THEN '15-19' WHEN age >= 10 AND age < 15 THEN '10-14' WHEN age >= 5 AND age < 10 THEN '5-9' WHEN age >= 0 AND age < 5 THEN '0-4' ELSE 'unclassified' END AS age_group_new
FROM a, m
