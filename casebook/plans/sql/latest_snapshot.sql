-- The newest workbook by its first yymmdd run, ties to the smallest path, with its run key.
WITH f AS (
  SELECT DISTINCT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM sheet_cells
), d AS (
  SELECT path, name, regexp_extract(name, '([0-9]{6})', 1) AS digits FROM f
), c AS (
  SELECT path, TRY_CAST(make_date(2000 + CAST(digits[1:2] AS INTEGER), CAST(digits[3:4] AS INTEGER),
                                   CAST(digits[5:6] AS INTEGER)) AS DATE) AS snap_date,
         regexp_replace(lower(regexp_replace(name, '\.[^.]*$', '')), '[^a-z0-9]+', '_', 'g') AS run_key
  FROM d WHERE digits <> ''
)
SELECT path, snap_date, run_key FROM c ORDER BY snap_date DESC NULLS LAST, path LIMIT 1
