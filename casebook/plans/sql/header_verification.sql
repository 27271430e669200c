-- Each sheet column's flattened header beside the catalogue field expected at that position.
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
), heads AS (
  SELECT c.path, c.sheet, CAST(c.col_idx AS INTEGER) AS col_idx,
         replace(string_agg(regexp_replace(c.cell_value, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '_' ORDER BY c.row_idx), ' ', '_') AS header
  FROM sheet_cells c JOIN starts s USING (path, sheet)
  WHERE c.is_text AND c.col_idx BETWEEN 1 AND 100 AND regexp_replace(c.cell_value, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') <> '' AND c.row_idx < s.start_row
  GROUP BY 1, 2, 3
), summary AS (
  SELECT e.path, e.sheet, y.reg_year AS year, e.start_row, e.end_row,
         CAST(e.end_row - e.start_row + 1 AS INTEGER) AS row_count, CAST(w.col_count AS INTEGER) AS col_count,
         CASE WHEN w.col_count >= 1 THEN
  CASE WHEN floor((w.col_count - 1) / 26) > 26 THEN chr(CAST(64 + floor((floor((w.col_count - 1) / 26) - 1) / 26) AS INTEGER)) ELSE '' END
  || CASE WHEN floor((w.col_count - 1) / 26) > 0 THEN chr(CAST(65 + (floor((w.col_count - 1) / 26) - 1) % 26 AS INTEGER)) ELSE '' END
  || chr(CAST(65 + (w.col_count - 1) % 26 AS INTEGER)) END AS last_col_head_ref
  FROM ends e JOIN (SELECT DISTINCT path, sheet, CAST(regexp_replace(sheet, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS INTEGER) AS reg_year FROM sheet_cells WHERE regexp_full_match(regexp_replace(sheet, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '[0-9]{4}')) y USING (path, sheet)
  LEFT JOIN (SELECT path, sheet, max(col_idx) AS col_count FROM heads GROUP BY 1, 2) w USING (path, sheet)
), fields AS (
  SELECT CAST(schema_year AS INTEGER) AS schema_year, field,
         CAST(row_number() OVER (PARTITION BY schema_year ORDER BY field_pos, field) AS INTEGER) AS field_pos
  FROM column_catalogue WHERE regexp_replace(field, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') <> ''
), pick AS (
  SELECT y.path, y.sheet, y.reg_year, max(v.schema_year) AS schema_year
  FROM (SELECT DISTINCT path, sheet, CAST(regexp_replace(sheet, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS INTEGER) AS reg_year FROM sheet_cells WHERE regexp_full_match(regexp_replace(sheet, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '[0-9]{4}')) y JOIN (SELECT DISTINCT CAST(schema_year AS INTEGER) AS schema_year FROM column_catalogue) v
    ON v.schema_year <= y.reg_year
  GROUP BY 1, 2, 3
), schema AS (
  SELECT p.path, p.sheet, p.reg_year, p.schema_year, f.field_pos, f.field FROM pick p JOIN fields f USING (schema_year)
),
nf AS (SELECT path, sheet, max(field_pos) AS nf FROM schema GROUP BY 1, 2),
spine AS (
  SELECT s.path, s.sheet, s.year, CAST(unnest(range(1, greatest(coalesce(s.col_count, 0), n.nf) + 1)) AS INTEGER) AS col_idx
  FROM summary s JOIN nf n USING (path, sheet)
)
SELECT sp.path, sp.sheet, sp.year, sp.col_idx, CASE WHEN sp.col_idx >= 1 THEN
  CASE WHEN floor((sp.col_idx - 1) / 26) > 26 THEN chr(CAST(64 + floor((floor((sp.col_idx - 1) / 26) - 1) / 26) AS INTEGER)) ELSE '' END
  || CASE WHEN floor((sp.col_idx - 1) / 26) > 0 THEN chr(CAST(65 + (floor((sp.col_idx - 1) / 26) - 1) % 26 AS INTEGER)) ELSE '' END
  || chr(CAST(65 + (sp.col_idx - 1) % 26 AS INTEGER)) END AS excel_ref,
       h.header AS raw_excel_header, sc.field AS metadata_fieldname
FROM spine sp
LEFT JOIN heads h ON h.path = sp.path AND h.sheet = sp.sheet AND h.col_idx = sp.col_idx
LEFT JOIN schema sc ON sc.path = sp.path AND sc.sheet = sp.sheet AND sc.field_pos = sp.col_idx
