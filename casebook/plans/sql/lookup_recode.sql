-- The code of every present category mark; conflicting lookup keys count as missing.
WITH lk AS (
  SELECT original_column, key, CASE WHEN count(DISTINCT coalesce(c, '<null>')) = 1 THEN min(c) END AS code
  FROM (SELECT original_column, nullif(trim(regexp_replace(lower(raw_value), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS key,
               CASE WHEN nullif(trim(regexp_replace(lower(code), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IN ('new', 'relapse', 'failure', 'ltfu', 'tf_in', 'other', 'unknown', 'unclassified')
                    THEN nullif(trim(regexp_replace(lower(code), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END AS c
        FROM term_codes WHERE vocabulary = 'category')
  WHERE key IS NOT NULL GROUP BY 1, 2
), marks AS (
  SELECT src_row, 'cat_new' AS original_column, cat_new AS raw_value, nullif(trim(regexp_replace(lower(cat_new), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS key FROM case_register WHERE nullif(trim(regexp_replace(lower(cat_new), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL
  UNION ALL
  SELECT src_row, 'cat_relapse' AS original_column, cat_relapse AS raw_value, nullif(trim(regexp_replace(lower(cat_relapse), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS key FROM case_register WHERE nullif(trim(regexp_replace(lower(cat_relapse), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL
  UNION ALL
  SELECT src_row, 'cat_other' AS original_column, cat_other AS raw_value, nullif(trim(regexp_replace(lower(cat_other), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS key FROM case_register WHERE nullif(trim(regexp_replace(lower(cat_other), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL
), coded AS (
  SELECT m.src_row, m.original_column, m.raw_value, lk.code AS cat_code
  FROM marks m LEFT JOIN lk ON lk.original_column = m.original_column AND lk.key = m.key
)
SELECT src_row, original_column, raw_value, cat_code FROM coded
