-- Sex-split rate series of every non-national node beside that year's national total rate.
WITH nr AS (WITH loaded AS (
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
), islands AS (SELECT DISTINCT island_name AS n FROM geo_codes UNION SELECT 'unclassified'),
villages AS (SELECT DISTINCT village_name AS n FROM geo_codes),
lk AS (
  SELECT original_column, nullif(trim(regexp_replace(lower(raw_value), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS key, code_id,
         CASE WHEN island_manual IN (SELECT n FROM islands) THEN island_manual END AS island,
         CASE WHEN st_village_manual IN (SELECT n FROM villages) THEN st_village_manual END AS st_village,
         CASE WHEN nt_village_manual IN (SELECT n FROM villages) THEN nt_village_manual END AS nt_village
  FROM address_codes
), best AS (
  SELECT original_column, key, arg_min(island, code_id) FILTER (WHERE island IS NOT NULL) AS island,
         arg_min(st_village, code_id) FILTER (WHERE st_village IS NOT NULL) AS st_village,
         arg_min(nt_village, code_id) FILTER (WHERE nt_village IS NOT NULL) AS nt_village
  FROM lk WHERE key IS NOT NULL GROUP BY 1, 2
), ev AS (
  SELECT r.src_row, a.island AS i1, a.st_village AS s1, a.nt_village AS n1, t.island AS i2, t.st_village AS s2, t.nt_village AS n2
  FROM case_register r
  LEFT JOIN best a ON a.original_column = 'address' AND a.key = nullif(trim(regexp_replace(lower(r.address), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')
  LEFT JOIN best t ON t.original_column = 'treatment_unit' AND t.key = nullif(trim(regexp_replace(lower(r.treatment_unit), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')
), places AS (
  SELECT src_row, coalesce(i1, i2) AS island, coalesce(s1, s2) AS st_village, coalesce(n1, n2) AS nt_village FROM ev
), dim AS (
  SELECT island_name, arg_min(division_name, island_code) AS division_name, arg_min(division_code, island_code) AS division_code,
         min(island_code) AS island_code
  FROM geo_codes GROUP BY 1
), enriched AS (
  SELECT p.src_row, p.island,
         CASE WHEN p.island = 'unclassified' THEN 'unclassified' ELSE d.division_name END AS division,
         CASE WHEN p.island = 'unclassified' THEN 'unclassified' ELSE d.division_code END AS division_code,
         CASE WHEN p.island = 'unclassified' THEN 'unclassified' ELSE d.island_code END AS island_code,
         CASE WHEN p.island IS NULL THEN NULL WHEN p.island = 'south tera' THEN 'st'
              WHEN p.island = 'unclassified' THEN 'unclassified' ELSE 'oi' END AS oi_st,
         p.st_village, p.nt_village,
         coalesce(p.island = 'south tera', FALSE) AS island_st_bin, coalesce(p.island = 'north tera', FALSE) AS island_nt_bin,
         CASE WHEN p.st_village = 'unclassified' THEN 'unclassified'
              WHEN p.island = 'south tera' AND p.st_village = 'bekoa' THEN 'bkc'
              WHEN p.island = 'south tera' AND p.st_village IS NOT NULL THEN 'tuc'
              WHEN p.island = 'north tera' THEN 'ntc' END AS council
  FROM places p LEFT JOIN dim d ON d.island_name = p.island
), cases AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(r.reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '[0-9]{1,9}') THEN CAST(regexp_replace(r.reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS INTEGER) END AS year,
         CASE WHEN lower(regexp_replace(r.sex, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('m', 'male', 'mn') THEN 'male'
              WHEN lower(regexp_replace(r.sex, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('f', 'female') THEN 'female' END AS sex2,
         e.*
  FROM case_register r JOIN enriched e USING (src_row)
  WHERE (nullif(trim(regexp_replace(lower(r.name), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AND (nullif(trim(regexp_replace(lower(r.tb_no), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL)
), kept AS (
  SELECT * FROM cases WHERE year BETWEEN 1998 AND 2024 AND (island IS NULL OR island <> 'unclassified')
), tiers AS (
  SELECT 'national' AS geo, 'national' AS name, year, sex2 FROM kept
  UNION ALL SELECT 'division', division, year, sex2 FROM kept
  UNION ALL SELECT 'oi_st', oi_st, year, sex2 FROM kept
  UNION ALL SELECT 'island', island, year, sex2 FROM kept
  UNION ALL SELECT 'council', council, year, sex2 FROM kept
  UNION ALL SELECT 'village', st_village, year, sex2 FROM kept
), counts AS (
SELECT geo, name, year, 'total' AS sex, count(*) AS cases FROM tiers GROUP BY 1, 2, 3
UNION ALL
SELECT geo, name, year, sex2, count(*) FROM tiers WHERE sex2 IS NOT NULL GROUP BY 1, 2, 3, 4
), pop AS (
  SELECT geo, name, year, sex, CAST(population AS BIGINT) AS population FROM hroll
  UNION ALL SELECT geo, name, year, sex, population FROM interp WHERE geo IN ('island', 'village')
)
SELECT p.geo, p.name, p.year, p.sex, p.population, coalesce(c.cases, 0) AS cases,
       CASE WHEN p.population > 0 THEN coalesce(c.cases, 0) / p.population * 100000 END AS cnr
FROM pop p LEFT JOIN counts c ON c.geo = p.geo AND c.name = p.name AND c.year = p.year AND c.sex = p.sex
WHERE p.year BETWEEN 1998 AND 2024 AND p.name <> 'unclassified')
SELECT r.geo, r.name, r.year, r.sex, r.cnr, n.cnr AS national_cnr
FROM nr r LEFT JOIN (SELECT year, cnr FROM nr WHERE geo = 'national' AND sex = 'total') n USING (year)
WHERE r.sex IN ('male', 'female') AND r.geo <> 'national' AND r.name <> 'unclassified'
