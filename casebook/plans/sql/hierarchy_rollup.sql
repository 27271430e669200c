-- Island and hub-village estimates summed to divisions, oi_st, the nation and councils per year and sex.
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
), iv AS (
  SELECT geo, name, sex, year_from, p0, ln(p1 / p0) / (year_to - year_from) AS r FROM (
    SELECT geo, name, sex, census_year AS year_from, population AS p0,
           lead(census_year) OVER w AS year_to, lead(population) OVER w AS p1
    FROM rollup WINDOW w AS (PARTITION BY geo, name, sex ORDER BY census_year))
  WHERE year_to IS NOT NULL AND p0 > 0 AND p1 > 0
), keys AS (SELECT geo, name, sex, arg_max(population, census_year) AS latest FROM rollup GROUP BY 1, 2, 3),
grid AS (SELECT k.*, CAST(y.year AS INTEGER) AS year FROM keys k, (SELECT unnest(range(1990, 2026)) AS year) y),
est AS (
  SELECT g.geo, g.name, g.sex, g.year, g.latest, c.population AS census,
         coalesce((SELECT arg_max(struct_pack(p0 := i.p0, r := i.r, f := i.year_from), i.year_from) FROM iv i
                   WHERE i.geo = g.geo AND i.name = g.name AND i.sex = g.sex AND i.year_from <= g.year),
                  (SELECT arg_min(struct_pack(p0 := i.p0, r := i.r, f := i.year_from), i.year_from) FROM iv i
                   WHERE i.geo = g.geo AND i.name = g.name AND i.sex = g.sex)) AS iv
  FROM grid g LEFT JOIN rollup c ON c.geo = g.geo AND c.name = g.name AND c.sex = g.sex AND c.census_year = g.year
), interp AS (
  SELECT geo, name, sex, year,
         CAST(round_even(coalesce(census, CASE WHEN iv IS NOT NULL THEN iv.p0 * exp(iv.r * (year - iv.f)) ELSE latest END), 0) AS BIGINT) AS population,
         CASE WHEN census IS NOT NULL THEN 'census' ELSE 'estimate' END AS data_type
  FROM est
), hroll AS (
  SELECT m.parent_geo AS geo, m.parent_name AS name, i.sex, i.year, sum(i.population) AS population
  FROM interp i JOIN membership m ON i.geo = m.child_geo AND i.name = m.child_name
  WHERE i.geo IN ('island', 'village') AND m.parent_geo IN ('division', 'oi_st', 'national', 'council')
  GROUP BY 1, 2, 3, 4
)
SELECT geo, name, sex, year, CAST(population AS BIGINT) AS population FROM hroll
