-- Census series plus parent sums where every expected child was counted.
WITH loaded AS (
  SELECT census_row, nullif(trim(regexp_replace(lower(geo), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS geo, nullif(trim(regexp_replace(lower(name), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS name, nullif(trim(regexp_replace(lower(sex), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS sex,
         CAST(census_year AS INTEGER) AS census_year, CAST(regexp_replace(population, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS population
  FROM census_counts WHERE regexp_full_match(regexp_replace(population, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '[0-9]+(\.[0-9]+)?')
), series AS (
  SELECT geo, name, sex, census_year, arg_min(population, census_row) AS population FROM loaded GROUP BY 1, 2, 3, 4
), membership AS (SELECT DISTINCT * FROM (
  SELECT 'island' AS child_geo, island_name AS child_name, 'division' AS parent_geo, division_name AS parent_name FROM geo_codes
  UNION ALL SELECT 'island', island_name, 'oi_st', oi_st FROM geo_codes
  UNION ALL SELECT 'island', island_name, 'national', 'national' FROM geo_codes
  UNION ALL SELECT 'village', village_name, 'council', council FROM geo_codes WHERE island_name = 'south tera' AND council IS NOT NULL
  UNION ALL SELECT 'village', village_name, 'island', 'south tera' FROM geo_codes WHERE island_name = 'south tera'
  UNION ALL SELECT 'island', 'north tera', 'council', 'ntc' FROM geo_codes WHERE island_name = 'north tera' AND council = 'ntc'
)),
m AS (SELECT * FROM membership WHERE parent_geo IN ('division', 'oi_st', 'council')),
expected AS (SELECT parent_geo, parent_name, count(DISTINCT (child_geo, child_name)) AS e FROM m GROUP BY 1, 2),
sums AS (
  SELECT m.parent_geo AS geo, m.parent_name AS name, s.sex, s.census_year, sum(s.population) AS population,
         count(DISTINCT (s.geo, s.name)) AS k
  FROM series s JOIN m ON s.geo = m.child_geo AND s.name = m.child_name GROUP BY 1, 2, 3, 4
), rollup AS (
  SELECT geo, name, sex, census_year, population, 'census' AS data_type FROM series
  UNION ALL
  SELECT s.geo, s.name, s.sex, s.census_year, s.population, 'census'
  FROM sums s JOIN expected e ON e.parent_geo = s.geo AND e.parent_name = s.name WHERE s.k = e.e
)
SELECT * FROM rollup
