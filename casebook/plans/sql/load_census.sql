-- The long census with normalised labels, numeric populations and node codes.
WITH c AS (
  SELECT census_row, nullif(trim(regexp_replace(lower(geo), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS geo, nullif(trim(regexp_replace(lower(name), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS name, nullif(trim(regexp_replace(lower(sex), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS sex,
         CAST(census_year AS INTEGER) AS census_year, CAST(regexp_replace(population, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) AS population
  FROM census_counts WHERE regexp_full_match(regexp_replace(population, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '[0-9]+(\.[0-9]+)?')
), codes AS (
  SELECT 'island' AS g, nullif(trim(regexp_replace(lower(island_name), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS n, min(island_code) AS code FROM geo_codes GROUP BY 1, 2
  UNION ALL
  SELECT 'village', nullif(trim(regexp_replace(lower(village_name), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), min(village_code) FROM geo_codes WHERE island_name = 'south tera' GROUP BY 1, 2
)
SELECT census_row, geo, name, sex, census_year, population, code
FROM c LEFT JOIN codes ON c.geo = codes.g AND c.name = codes.n
