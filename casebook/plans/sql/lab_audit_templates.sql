-- Distinct laboratory results per test, with counts, the columns they occur in and earlier coding.
WITH cells AS (
  UNPIVOT (SELECT COLUMNS('^(sm_|gx_|c_)') FROM case_register) ON COLUMNS(*) INTO NAME col VALUE cell
), results AS (
  SELECT CASE WHEN col LIKE 'sm\_%' ESCAPE '\' THEN 'smear' WHEN col LIKE 'gx\_%' ESCAPE '\' THEN 'xpert' ELSE 'culture' END AS test, col,
         nullif(trim(regexp_replace(lower(cell), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value
  FROM cells
), counts AS (
  SELECT test, clean_value, count(*) AS n, string_agg(DISTINCT col, ' | ' ORDER BY col) AS columns_present
  FROM results WHERE clean_value IS NOT NULL GROUP BY ALL
), coded AS (
  SELECT vocabulary AS test, clean_value, code, note FROM term_codes
  QUALIFY row_number() OVER (PARTITION BY vocabulary, clean_value ORDER BY code_id) = 1
)
SELECT test, clean_value, n, columns_present, coalesce(code, '') AS result, coalesce(note, '') AS detail
FROM counts LEFT JOIN coded USING (test, clean_value)
