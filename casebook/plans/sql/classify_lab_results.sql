-- Positive, negative or unclassified for the diagnosis, end-of-treatment and all-visit lab texts.
SELECT src_row, CASE WHEN dx IS NULL OR dx = '' THEN NULL WHEN regexp_matches(regexp_replace(dx, 'not\s*detected', ' ', 'g'), '\b(scanty|sc|pos|positive|tx|trace|tnr|t|ti|detected|rr)\b|(^|[^0-9])[123]\+([^0-9]|$)|\b[0-9]+\s*(afb\b|/\s*100\s*field)|ve\+|\bc/p\b|\btl\)|rif\s*resist|culture\s*pos|rr\s*tb\s*detected') THEN 'pos' WHEN regexp_matches(dx, '\bneg|\b(n|nd)\b|not\s*detected') THEN 'neg' ELSE 'unclassified' END AS bac_dx_cat, CASE WHEN eot IS NULL OR eot = '' THEN NULL WHEN regexp_matches(regexp_replace(eot, 'not\s*detected', ' ', 'g'), '\b(scanty|sc|pos|positive|tx|trace|tnr|t|ti|detected|rr)\b|(^|[^0-9])[123]\+([^0-9]|$)|\b[0-9]+\s*(afb\b|/\s*100\s*field)|ve\+|\bc/p\b|\btl\)|rif\s*resist|culture\s*pos|rr\s*tb\s*detected') THEN 'pos' WHEN regexp_matches(eot, '\bneg|\b(n|nd)\b|not\s*detected') THEN 'neg' ELSE 'unclassified' END AS bac_eot_cat, CASE WHEN al IS NULL OR al = '' THEN NULL WHEN regexp_matches(regexp_replace(al, 'not\s*detected', ' ', 'g'), '\b(scanty|sc|pos|positive|tx|trace|tnr|t|ti|detected|rr)\b|(^|[^0-9])[123]\+([^0-9]|$)|\b[0-9]+\s*(afb\b|/\s*100\s*field)|ve\+|\bc/p\b|\btl\)|rif\s*resist|culture\s*pos|rr\s*tb\s*detected') THEN 'pos' WHEN regexp_matches(al, '\bneg|\b(n|nd)\b|not\s*detected') THEN 'neg' ELSE 'unclassified' END AS bac_all_cat
FROM (SELECT src_row, nullif(concat_ws(' | ', nullif(trim(regexp_replace(lower(sm_0_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(gx_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')), '') AS dx, nullif(concat_ws(' | ', nullif(trim(regexp_replace(lower(sm_5_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_6_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_8_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')), '') AS eot, nullif(concat_ws(' | ', nullif(trim(regexp_replace(lower(sm_0_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_2_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_5_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_6_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_8_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_2_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(gx_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_2_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')), '') AS al FROM case_register)
