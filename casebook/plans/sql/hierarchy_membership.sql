-- Every (child, ancestor) pair of the geography.
SELECT DISTINCT * FROM (
  SELECT 'island' AS child_geo, island_name AS child_name, 'division' AS parent_geo, division_name AS parent_name FROM geo_codes
  UNION ALL SELECT 'island', island_name, 'oi_st', oi_st FROM geo_codes
  UNION ALL SELECT 'island', island_name, 'national', 'national' FROM geo_codes
  UNION ALL SELECT 'village', village_name, 'council', council FROM geo_codes WHERE island_name = 'south tera' AND council IS NOT NULL
  UNION ALL SELECT 'village', village_name, 'island', 'south tera' FROM geo_codes WHERE island_name = 'south tera'
  UNION ALL SELECT 'island', 'north tera', 'council', 'ntc' FROM geo_codes WHERE island_name = 'north tera' AND council = 'ntc'
)
