-- One row per node of all six tiers with its ancestor attributes.
SELECT 'national' AS geo, 'national' AS name, NULL AS code, NULL AS division, NULL AS oi_st, NULL AS island, NULL AS council
UNION ALL SELECT DISTINCT 'division', division_name, division_code, NULL, NULL, NULL, NULL FROM geo_codes
UNION ALL SELECT DISTINCT 'oi_st', oi_st, NULL, NULL, NULL, NULL, NULL FROM geo_codes
UNION ALL SELECT DISTINCT 'island', island_name, island_code, division_name, oi_st, NULL, NULL FROM geo_codes
UNION ALL SELECT DISTINCT 'council', council, NULL, division_name, oi_st, island_name, NULL FROM geo_codes WHERE council IS NOT NULL
UNION ALL SELECT DISTINCT 'village', village_name, village_code, division_name, oi_st, island_name, council FROM geo_codes
  WHERE island_name = 'south tera'
