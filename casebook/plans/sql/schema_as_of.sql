-- Each year sheet's field list from the latest catalogue version not after its year.
WITH fields AS (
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
)
SELECT path, sheet, reg_year, schema_year, field_pos, field FROM schema
