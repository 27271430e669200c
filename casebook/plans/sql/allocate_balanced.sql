-- The national trend allocated to islands by share; the hub takes the unrounded residual.
WITH nat AS (WITH loaded AS (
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
WHERE rate IS NOT NULL), ps AS (WITH loaded AS (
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
WHERE k.geo IN ('island', 'village')),
obs AS (SELECT geo, name, census_year AS t, share AS v FROM ps WHERE share IS NOT NULL AND census_year BETWEEN 1990 AND 2025),
ends AS (
  SELECT geo, name, arg_min(t, t) AS t0, arg_min(v, t) AS v0, arg_max(t, t) AS t1, arg_max(v, t) AS v1 FROM obs GROUP BY geo, name
), grid AS (SELECT e.*, CAST(y.year AS INTEGER) AS year FROM ends e, (SELECT unnest(range(1990, 2026)) AS year) y),
ext AS (
  SELECT g.*,
         (SELECT arg_max(struct_pack(t := p.t, v := p.v), p.t) FROM obs p WHERE p.geo = g.geo AND p.name = g.name AND p.t <= g.year) AS pv,
         (SELECT arg_min(struct_pack(t := p.t, v := p.v), p.t) FROM obs p WHERE p.geo = g.geo AND p.name = g.name AND p.t >= g.year) AS nx,
         CASE WHEN t1 > t0 THEN (v1 - v0) / (t1 - t0) ELSE 0 END AS d
  FROM grid g
), val AS (
  SELECT *, CASE WHEN year < t0 THEN v0 + (year - t0) * d * 0.5
                 WHEN year > t1 THEN v1 + (year - t1) * d * 0.5
                 WHEN pv.t = nx.t THEN pv.v
                 ELSE pv.v + (year - pv.t) * (nx.v - pv.v) / (nx.t - pv.t) END AS ext_value,
            greatest(ext_value, v0 * 0.5) AS floored
  FROM ext
),
shares AS (
  SELECT geo, name, year, floored AS share_floored,
         floored / sum(floored) OVER (PARTITION BY CASE WHEN geo = 'island' THEN 'national' ELSE 'south tera' END, year) AS share
  FROM val
),
isl AS (SELECT s.name AS island, s.year, s.share, n.nat_total FROM shares s JOIN nat n USING (year) WHERE s.geo = 'island'),
alloc AS (
  SELECT island, year,
         CASE WHEN island = 'south tera'
              THEN nat_total - coalesce(sum(CASE WHEN island <> 'south tera' THEN round_even(nat_total * share, 0) END) OVER (PARTITION BY year), 0)
              ELSE round_even(nat_total * share, 0) END AS population
  FROM isl
)
SELECT island, year, population FROM alloc
