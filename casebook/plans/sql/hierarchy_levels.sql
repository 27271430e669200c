-- Division, island and hub-village names ranked by their smallest numeric code.
WITH names AS (
  SELECT 'division' AS geo, division_name AS name, division_code AS code FROM geo_codes
  UNION ALL SELECT 'island', island_name, island_code FROM geo_codes
  UNION ALL SELECT 'village', village_name, village_code FROM geo_codes WHERE island_name = 'south tera'
), lv AS (
  SELECT geo, name, min(TRY_CAST(trim(code) AS INTEGER)) AS code_num FROM names GROUP BY 1, 2
)
SELECT geo, name, code_num,
       CAST(row_number() OVER (PARTITION BY geo ORDER BY code_num NULLS LAST, name) AS INTEGER) AS level_rank
FROM lv
