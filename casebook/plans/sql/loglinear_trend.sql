-- Least squares of ln(national total) on year over all census years, evaluated for 1990..2025.
WITH loaded AS (
  SELECT census_row, nullif(trim(regexp_replace(lower(geo), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS geo, nullif(trim(regexp_replace(lower(name), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS name, nullif(trim(regexp_replace(lower(sex), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS sex,
         CAST(census_year AS INTEGER) AS census_year, CAST(regexp_replace(population, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS population
  FROM census_counts WHERE regexp_full_match(regexp_replace(population, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '[0-9]+(\.[0-9]+)?')
), series AS (
  SELECT geo, name, sex, census_year, arg_min(population, census_row) AS population FROM loaded GROUP BY 1, 2, 3, 4
), pts AS (
  SELECT CAST(census_year AS DOUBLE) AS x, ln(population) AS y FROM series
  WHERE geo = 'national' AND sex = 'total' AND population > 0
), fit AS (
  SELECT regr_slope(y, x) AS rate, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2 FROM pts
)
SELECT CAST(y.year AS INTEGER) AS year, exp(intercept + rate * y.year) AS nat_total, rate, intercept, r2
FROM fit, (SELECT unnest(range(1990, 2026)) AS year) y
WHERE rate IS NOT NULL
