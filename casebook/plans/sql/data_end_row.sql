-- Last data row: the key row before the first gap of three or more blank key cells, else the sheet's last row.
WITH starts AS (SELECT * FROM (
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
)), keys AS (
  SELECT DISTINCT c.path, c.sheet, c.row_idx AS r
  FROM sheet_cells c JOIN starts s USING (path, sheet)
  WHERE c.col_idx = 3 AND regexp_replace(c.cell_value, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') <> '' AND c.row_idx >= s.start_row
), nxt AS (
  SELECT path, sheet, r, lead(r) OVER (PARTITION BY path, sheet ORDER BY r) AS r2 FROM keys
), gap AS (
  SELECT path, sheet, min(r) AS gap_end FROM nxt WHERE r2 - r > 3 GROUP BY 1, 2
), last_row AS (
  SELECT c.path, c.sheet, max(c.row_idx) AS last_row FROM sheet_cells c JOIN starts s USING (path, sheet) GROUP BY 1, 2
), ends AS (
  SELECT s.path, s.sheet, s.start_row, CAST(coalesce(g.gap_end, l.last_row) AS INTEGER) AS end_row
  FROM starts s LEFT JOIN gap g USING (path, sheet) LEFT JOIN last_row l USING (path, sheet)
)
SELECT path, sheet, start_row, end_row FROM ends
