-- Regimen code and note through the value-keyed regimen lookup; conflicting keys count as missing.
WITH lk AS (
  SELECT clean_value AS key, nullif(trim(regexp_replace(lower(code), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS c, note FROM term_codes WHERE vocabulary = 'regimen' AND clean_value IS NOT NULL
), u AS (
  SELECT key, CASE WHEN count(DISTINCT to_json({'c': c, 'n': note})) = 1 THEN first(c) END AS code,
         CASE WHEN count(DISTINCT to_json({'c': c, 'n': note})) = 1 THEN first(note) END AS note
  FROM lk GROUP BY key
)
SELECT r.src_row, CASE WHEN u.code IN ('cat1', 'cat2', 'cat3', 'unclassified') THEN u.code END AS regimen_clean,
       u.note AS regimen_note
FROM case_register r LEFT JOIN u ON nullif(trim(regexp_replace(lower(r.regimen), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') = u.key
