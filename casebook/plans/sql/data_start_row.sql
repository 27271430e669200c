-- First of the top 20 rows whose number, name and sex anchors all qualify.
WITH ys AS (
  SELECT DISTINCT path, sheet FROM sheet_cells WHERE regexp_full_match(regexp_replace(sheet, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '[0-9]{4}')
), cells AS (
  SELECT c.path, c.sheet, c.row_idx, c.col_idx, regexp_replace(c.cell_value, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS v
  FROM sheet_cells c JOIN ys USING (path, sheet)
  WHERE c.row_idx <= 20 AND c.col_idx IN (3, 4, 5)
), rows AS (
  SELECT path, sheet, row_idx,
         bool_or(col_idx = 3 AND regexp_full_match(v, '[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(v AS DOUBLE) > 0
                 AND TRY_CAST(v AS DOUBLE) = floor(TRY_CAST(v AS DOUBLE))) AS num_ok,
         bool_or(col_idx = 4 AND length(v) >= 2 AND NOT regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS name_ok,
         bool_or(col_idx = 5 AND lower(v) IN ('m', 'f', 'male', 'female')) AS sex_ok
  FROM cells GROUP BY 1, 2, 3
)
SELECT path, sheet, CAST(min(row_idx) AS INTEGER) AS start_row FROM rows
WHERE num_ok AND name_ok AND sex_ok GROUP BY 1, 2
