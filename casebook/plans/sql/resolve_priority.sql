-- Island and villages per line from the best-priority coded place evidence, each chosen independently.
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
)
SELECT src_row, island, st_village, nt_village FROM places
