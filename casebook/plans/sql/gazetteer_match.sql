-- Candidate places per distinct normalised address by literal synonym substring.
WITH a AS (SELECT DISTINCT nullif(trim(regexp_replace(lower(address), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS address FROM case_register WHERE nullif(trim(regexp_replace(lower(address), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL),
t AS (SELECT nullif(trim(regexp_replace(lower(search_term), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS term, official_name, lower(trim(category)) AS cat FROM gazetteer WHERE nullif(trim(regexp_replace(lower(search_term), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL),
m AS (SELECT a.address, t.official_name, t.cat FROM a LEFT JOIN t ON contains(a.address, t.term))
SELECT address,
       list_sort(list_distinct(coalesce(list(official_name) FILTER (WHERE cat = 'island'), []))) AS islands,
       list_sort(list_distinct(coalesce(list(official_name) FILTER (WHERE cat = 'st village'), []))) AS st_villages,
       list_sort(list_distinct(coalesce(list(official_name) FILTER (WHERE cat = 'nt village'), []))) AS nt_villages
FROM m GROUP BY address
