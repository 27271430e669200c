-- Years from max(1998, first observed) to min(2024, last observed) among valid lines.
WITH y AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '[0-9]{1,9}') THEN CAST(regexp_replace(reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS INTEGER) END AS year
  FROM case_register WHERE (nullif(trim(regexp_replace(lower(name), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AND (nullif(trim(regexp_replace(lower(tb_no), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL)
), r AS (SELECT greatest(min(year), 1998) AS lo, least(max(year), 2024) AS hi FROM y WHERE year IS NOT NULL)
SELECT CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS year FROM r WHERE lo <= hi
