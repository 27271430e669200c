-- Suggested island and villages per distinct address from manual entries, unique matches and inference.
WITH g AS (WITH a AS (SELECT DISTINCT nullif(trim(regexp_replace(lower(address), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS address FROM case_register WHERE nullif(trim(regexp_replace(lower(address), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL),
t AS (SELECT nullif(trim(regexp_replace(lower(search_term), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS term, official_name, lower(trim(category)) AS cat FROM gazetteer WHERE nullif(trim(regexp_replace(lower(search_term), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL),
m AS (SELECT a.address, t.official_name, t.cat FROM a LEFT JOIN t ON contains(a.address, t.term))
SELECT address,
       list_sort(list_distinct(coalesce(list(official_name) FILTER (WHERE cat = 'island'), []))) AS islands,
       list_sort(list_distinct(coalesce(list(official_name) FILTER (WHERE cat = 'st village'), []))) AS st_villages,
       list_sort(list_distinct(coalesce(list(official_name) FILTER (WHERE cat = 'nt village'), []))) AS nt_villages
FROM m GROUP BY address),
cnt AS (SELECT nullif(trim(regexp_replace(lower(address), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS address, count(*) AS n FROM case_register WHERE nullif(trim(regexp_replace(lower(address), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL GROUP BY 1),
man AS (
  SELECT clean_value, arg_min(struct_pack(i := island_manual, s := st_village_manual, t := nt_village_manual), code_id) AS m
  FROM address_codes WHERE original_column = 'address' GROUP BY 1
), j AS (
  SELECT g.*, man.m.i AS im, man.m.s AS sm, man.m.t AS nm FROM g LEFT JOIN man ON man.clean_value = g.address
), isl AS (
  SELECT *, CASE WHEN im IN (SELECT island_name FROM geo_codes) OR im = 'unclassified' THEN im
                 WHEN len(islands) = 1 THEN islands[1]
                 WHEN len(islands) = 0 AND len(st_villages) > 0 AND len(nt_villages) = 0 THEN 'south tera'
                 WHEN len(islands) = 0 AND len(nt_villages) > 0 AND len(st_villages) = 0 THEN 'north tera' END AS island
  FROM j
)
SELECT i.address, c.n, i.island,
       CASE WHEN i.island = 'south tera' THEN
            CASE WHEN i.sm IN (SELECT village_name FROM geo_codes WHERE island_name = 'south tera') THEN i.sm
                 WHEN len(i.st_villages) = 1 THEN i.st_villages[1] END END AS st_village,
       CASE WHEN i.island = 'north tera' THEN
            CASE WHEN i.nm IN (SELECT village_name FROM geo_codes WHERE island_name = 'north tera') THEN i.nm
                 WHEN len(i.nt_villages) = 1 THEN i.nt_villages[1] END END AS nt_village
FROM isl i JOIN cnt c USING (address)
