-- Per case identity (year, tb_id): the line with the greatest captured_at, ties to the greatest src_row, and the line count.
WITH ids AS (SELECT src_row,
       regexp_replace(reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') || '_' || coalesce(lpad(d, CAST(greatest(length(d), 4) AS INTEGER), '0'), 'NA') AS tb_id
FROM (SELECT src_row, reg_year, nullif(regexp_extract(tb_no, '([0-9]+)', 1), '') AS d FROM case_register)),
l AS (
  SELECT CAST(regexp_replace(r.reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS INTEGER) AS year, i.tb_id, r.src_row, r.captured_at
  FROM case_register r JOIN ids i USING (src_row)
  WHERE regexp_full_match(regexp_replace(r.reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '[0-9]{4}') AND (nullif(trim(regexp_replace(lower(r.tb_no), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AND (nullif(trim(regexp_replace(lower(r.name), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL)
)
SELECT year, tb_id, arg_max(src_row, (captured_at, src_row)) AS src_row, max(captured_at) AS captured_at, count(*) AS n_versions
FROM l GROUP BY 1, 2
