-- Confirmation at diagnosis and over all visits from register marks and lab classes.
WITH conf AS (
  SELECT src_row, CASE WHEN dx_cat = 'pos' OR bin THEN 'bc' WHEN reg = 'cd' OR dx_cat = 'neg' THEN 'cd' WHEN reg = 'unclassified' OR dx_cat = 'unclassified' THEN 'unclassified' END AS bc_cd_dx_comp, CASE WHEN all_cat = 'pos' OR bin THEN 'bc' WHEN reg = 'cd' OR all_cat = 'neg' THEN 'cd' WHEN reg = 'unclassified' OR all_cat = 'unclassified' THEN 'unclassified' END AS bc_cd_all_comp FROM (
    SELECT src_row, CASE WHEN b IS NULL AND c IS NULL THEN NULL WHEN b IN ('bc', 'bd') AND (c IS NULL OR c = 'bc') THEN 'bc' WHEN c = 'cd' AND (b IS NULL OR b = 'cd') THEN 'cd' ELSE 'unclassified' END AS reg, coalesce(b IN ('bc', 'bd'), FALSE) AS bin,
           CASE WHEN dx IS NULL OR dx = '' THEN NULL WHEN regexp_matches(regexp_replace(dx, 'not\s*detected', ' ', 'g'), '\b(scanty|sc|pos|positive|tx|trace|tnr|t|ti|detected|rr)\b|(^|[^0-9])[123]\+([^0-9]|$)|\b[0-9]+\s*(afb\b|/\s*100\s*field)|ve\+|\bc/p\b|\btl\)|rif\s*resist|culture\s*pos|rr\s*tb\s*detected') THEN 'pos' WHEN regexp_matches(dx, '\bneg|\b(n|nd)\b|not\s*detected') THEN 'neg' ELSE 'unclassified' END AS dx_cat, CASE WHEN al IS NULL OR al = '' THEN NULL WHEN regexp_matches(regexp_replace(al, 'not\s*detected', ' ', 'g'), '\b(scanty|sc|pos|positive|tx|trace|tnr|t|ti|detected|rr)\b|(^|[^0-9])[123]\+([^0-9]|$)|\b[0-9]+\s*(afb\b|/\s*100\s*field)|ve\+|\bc/p\b|\btl\)|rif\s*resist|culture\s*pos|rr\s*tb\s*detected') THEN 'pos' WHEN regexp_matches(al, '\bneg|\b(n|nd)\b|not\s*detected') THEN 'neg' ELSE 'unclassified' END AS all_cat
    FROM (SELECT src_row, nullif(trim(regexp_replace(lower(disease_site_bc_2017), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS b, nullif(trim(regexp_replace(lower(disease_site_cd_2017), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS c,
                 nullif(concat_ws(' | ', nullif(trim(regexp_replace(lower(sm_0_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(gx_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')), '') AS dx, nullif(concat_ws(' | ', nullif(trim(regexp_replace(lower(sm_0_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_2_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_5_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_6_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_8_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_2_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(gx_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_2_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')), '') AS al FROM case_register))
)
SELECT * FROM conf
