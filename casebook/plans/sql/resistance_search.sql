-- Resistance wording in the normalised text of every column, combined three-valued with the coded status.
WITH st AS (SELECT src_row,
       CASE WHEN s IS NULL THEN NULL
            WHEN s IN ('n', 'no', 'none', 'nil', 'neg', 'negative', 'dstb', 'ds-tb', 'ds') THEN 'dstb'
            WHEN s IN ('u', 'unknown', 'nr', 'not recorded') THEN 'nr'
            WHEN regexp_matches(s, '\b(rr|mdr|xdr)\b') OR s IN ('r/r', '(r/r)') THEN 'drtb'
            ELSE 'unclassified' END AS drtb_clean
FROM (SELECT src_row, regexp_replace(nullif(trim(regexp_replace(lower(drtb_status_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), '\s+[0-9]{1,4}[/\-][0-9]{1,4}[/\-][0-9]{1,4}$', '') AS s
      FROM case_register)),
hit AS (
  SELECT src_row, coalesce(regexp_matches(concat_ws(' | ', nullif(trim(regexp_replace(lower(workbook), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(reg_year), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(tb_no), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(month_ref), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(name), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sex), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(age), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(date_registered), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(date_started), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(address), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(treatment_unit), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(card_location_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(disease_site), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(disease_site_pulm_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(disease_site_ep_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(disease_site_bc_2017), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(disease_site_cd_2017), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(cat_new), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(cat_relapse), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(cat_other), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_0_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_2_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_5_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_6_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_8_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_2_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(gx_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_2_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(drtb_status_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(regimen), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(outcome_cured), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(outcome_complete), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(outcome_failure), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(outcome_died), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(outcome_ltfu), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(outcome_tf_out), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(outcome_not_evaluated_2017), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(outcome_sld_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(remarks), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')), '\bdrtb\b|\b(rr|mdr|xdr)([-\s]?tb)?\b|\bdrug\s*resistan|\brif\s*resist|\brifampicin\s*resistan'), FALSE) AS search_hit
  FROM case_register
)
SELECT h.src_row, h.search_hit,
       CASE WHEN s.drtb_clean = 'drtb' OR h.search_hit THEN TRUE WHEN s.drtb_clean IS NULL THEN NULL ELSE FALSE END AS drtb_comp_bin
FROM hit h JOIN st s USING (src_row)
