-- The raw register recovered from workbook cells: every row of every detected range, fields named by the catalogue.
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
), ranges AS (
  SELECT s.path, s.sheet, s.year AS reg_year, s.start_row, s.end_row, s.row_count FROM summary s
  WHERE EXISTS (SELECT 1 FROM schema c WHERE c.path = s.path AND c.sheet = s.sheet)
), spine AS (
  SELECT path, sheet, reg_year, CAST(unnest(range(start_row, end_row + 1)) AS INTEGER) AS row_idx FROM ranges
), named AS (
  SELECT c.path, c.sheet, c.row_idx, sc.field, c.cell_value
  FROM sheet_cells c JOIN ranges r ON r.path = c.path AND r.sheet = c.sheet AND c.row_idx BETWEEN r.start_row AND r.end_row
  JOIN schema sc ON sc.path = c.path AND sc.sheet = c.sheet AND sc.field_pos = c.col_idx
), wide AS (
  SELECT path, sheet, row_idx, max(cell_value) FILTER (WHERE field = 'month_ref') AS month_ref, max(cell_value) FILTER (WHERE field = 'date_registered') AS date_registered, max(cell_value) FILTER (WHERE field = 'tb_no') AS tb_no, max(cell_value) FILTER (WHERE field = 'name') AS name, max(cell_value) FILTER (WHERE field = 'sex') AS sex, max(cell_value) FILTER (WHERE field = 'age') AS age, max(cell_value) FILTER (WHERE field = 'address') AS address, max(cell_value) FILTER (WHERE field = 'treatment_unit') AS treatment_unit, max(cell_value) FILTER (WHERE field = 'disease_site') AS disease_site, max(cell_value) FILTER (WHERE field = 'cat_new') AS cat_new, max(cell_value) FILTER (WHERE field = 'cat_relapse') AS cat_relapse, max(cell_value) FILTER (WHERE field = 'cat_other') AS cat_other, max(cell_value) FILTER (WHERE field = 'sm_0_result') AS sm_0_result, max(cell_value) FILTER (WHERE field = 'sm_2_result') AS sm_2_result, max(cell_value) FILTER (WHERE field = 'sm_5_result') AS sm_5_result, max(cell_value) FILTER (WHERE field = 'sm_8_result') AS sm_8_result, max(cell_value) FILTER (WHERE field = 'regimen') AS regimen, max(cell_value) FILTER (WHERE field = 'outcome_cured') AS outcome_cured, max(cell_value) FILTER (WHERE field = 'outcome_complete') AS outcome_complete, max(cell_value) FILTER (WHERE field = 'outcome_failure') AS outcome_failure, max(cell_value) FILTER (WHERE field = 'outcome_died') AS outcome_died, max(cell_value) FILTER (WHERE field = 'outcome_ltfu') AS outcome_ltfu, max(cell_value) FILTER (WHERE field = 'outcome_tf_out') AS outcome_tf_out, max(cell_value) FILTER (WHERE field = 'remarks') AS remarks, max(cell_value) FILTER (WHERE field = 'date_started') AS date_started, max(cell_value) FILTER (WHERE field = 'sm_6_result') AS sm_6_result, max(cell_value) FILTER (WHERE field = 'disease_site_bc_2017') AS disease_site_bc_2017, max(cell_value) FILTER (WHERE field = 'disease_site_cd_2017') AS disease_site_cd_2017, max(cell_value) FILTER (WHERE field = 'outcome_not_evaluated_2017') AS outcome_not_evaluated_2017, max(cell_value) FILTER (WHERE field = 'card_location_2018') AS card_location_2018, max(cell_value) FILTER (WHERE field = 'disease_site_pulm_2018') AS disease_site_pulm_2018, max(cell_value) FILTER (WHERE field = 'disease_site_ep_2018') AS disease_site_ep_2018, max(cell_value) FILTER (WHERE field = 'drtb_status_2018') AS drtb_status_2018, max(cell_value) FILTER (WHERE field = 'outcome_sld_2018') AS outcome_sld_2018, max(cell_value) FILTER (WHERE field = 'sm_0_result_2023') AS sm_0_result_2023, max(cell_value) FILTER (WHERE field = 'sm_2_result_2023') AS sm_2_result_2023, max(cell_value) FILTER (WHERE field = 'sm_5_result_2023') AS sm_5_result_2023, max(cell_value) FILTER (WHERE field = 'sm_end_result_2023') AS sm_end_result_2023, max(cell_value) FILTER (WHERE field = 'gx_0_result_2023') AS gx_0_result_2023, max(cell_value) FILTER (WHERE field = 'c_0_result_2023') AS c_0_result_2023, max(cell_value) FILTER (WHERE field = 'c_2_result_2023') AS c_2_result_2023, max(cell_value) FILTER (WHERE field = 'c_5_result_2023') AS c_5_result_2023, max(cell_value) FILTER (WHERE field = 'c_end_result_2023') AS c_end_result_2023
  FROM named GROUP BY 1, 2, 3
)
SELECT s.path, s.sheet, s.reg_year, s.row_idx, w.month_ref, w.date_registered, w.tb_no, w.name, w.sex, w.age, w.address, w.treatment_unit, w.disease_site, w.cat_new, w.cat_relapse, w.cat_other, w.sm_0_result, w.sm_2_result, w.sm_5_result, w.sm_8_result, w.regimen, w.outcome_cured, w.outcome_complete, w.outcome_failure, w.outcome_died, w.outcome_ltfu, w.outcome_tf_out, w.remarks, w.date_started, w.sm_6_result, w.disease_site_bc_2017, w.disease_site_cd_2017, w.outcome_not_evaluated_2017, w.card_location_2018, w.disease_site_pulm_2018, w.disease_site_ep_2018, w.drtb_status_2018, w.outcome_sld_2018, w.sm_0_result_2023, w.sm_2_result_2023, w.sm_5_result_2023, w.sm_end_result_2023, w.gx_0_result_2023, w.c_0_result_2023, w.c_2_result_2023, w.c_5_result_2023, w.c_end_result_2023
FROM spine s LEFT JOIN wide w USING (path, sheet, row_idx)
