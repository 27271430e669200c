-- Valid cases per tier, node, year (1998..2024) and sex, with an all-sex total; 'unclassified' islands leave every tier.
WITH islands AS (SELECT DISTINCT island_name AS n FROM geo_codes UNION SELECT 'unclassified'),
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
)
SELECT geo, name, year, 'total' AS sex, count(*) AS cases FROM tiers GROUP BY 1, 2, 3
UNION ALL
SELECT geo, name, year, sex2, count(*) FROM tiers WHERE sex2 IS NOT NULL GROUP BY 1, 2, 3, 4
