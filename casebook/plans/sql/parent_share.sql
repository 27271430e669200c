-- Island and hub-village census totals as shares of the national and hub totals of the same year.
WITH loaded AS (
  SELECT census_row, nullif(trim(regexp_replace(lower(geo), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS geo, nullif(trim(regexp_replace(lower(name), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS name, nullif(trim(regexp_replace(lower(sex), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS sex,
         CAST(census_year AS INTEGER) AS census_year, CAST(regexp_replace(population, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS population
  FROM census_counts WHERE regexp_full_match(regexp_replace(population, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '[0-9]+(\.[0-9]+)?')
), series AS (
  SELECT geo, name, sex, census_year, arg_min(population, census_row) AS population FROM loaded GROUP BY 1, 2, 3, 4
), tot AS (SELECT * FROM series WHERE sex = 'total')
SELECT k.geo, k.name, k.census_year, k.population, p.population AS parent_population,
       CASE WHEN p.population <> 0 THEN k.population / p.population END AS share
FROM tot k LEFT JOIN tot p
  ON p.census_year = k.census_year
 AND ((k.geo = 'island' AND p.geo = 'national' AND p.name = 'national')
   OR (k.geo = 'village' AND p.geo = 'island' AND p.name = 'south tera'))
WHERE k.geo IN ('island', 'village')
