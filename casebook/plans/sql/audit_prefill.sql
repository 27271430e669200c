-- A fresh place audit carrying the manual coding of the lookup row with the same column and key.
WITH a AS (SELECT original_column, clean_value, count(*) AS n, arg_min(raw_value, src_row) AS raw_value FROM (
  SELECT src_row, 'address' AS original_column, address AS raw_value, nullif(trim(regexp_replace(lower(address), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
UNION ALL
  SELECT src_row, 'treatment_unit' AS original_column, treatment_unit AS raw_value, nullif(trim(regexp_replace(lower(treatment_unit), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value FROM case_register
) WHERE clean_value IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT original_column, clean_value,
         arg_min(struct_pack(i := island_manual, s := st_village_manual, t := nt_village_manual), code_id) AS m
  FROM address_codes WHERE clean_value IS NOT NULL GROUP BY 1, 2
)
SELECT a.original_column, a.clean_value, a.n,
       CASE WHEN m.clean_value IS NULL THEN '' ELSE m.m.i END AS island_manual,
       CASE WHEN m.clean_value IS NULL THEN '' ELSE m.m.s END AS st_village_manual,
       CASE WHEN m.clean_value IS NULL THEN '' ELSE m.m.t END AS nt_village_manual
FROM a LEFT JOIN m ON m.original_column = a.original_column AND m.clean_value = nullif(trim(regexp_replace(lower(a.raw_value), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')
