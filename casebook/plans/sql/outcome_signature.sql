-- Canonical outcome key: distinct 'column: value' parts sorted by code point, joined by ' | '.
SELECT src_row,
       nullif(array_to_string(list_sort(list_distinct(list_filter([CASE WHEN nullif(trim(regexp_replace(lower(outcome_cured), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_cured: ' || nullif(trim(regexp_replace(lower(outcome_cured), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END, CASE WHEN nullif(trim(regexp_replace(lower(outcome_complete), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_complete: ' || nullif(trim(regexp_replace(lower(outcome_complete), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END, CASE WHEN nullif(trim(regexp_replace(lower(outcome_failure), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_failure: ' || nullif(trim(regexp_replace(lower(outcome_failure), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END, CASE WHEN nullif(trim(regexp_replace(lower(outcome_died), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_died: ' || nullif(trim(regexp_replace(lower(outcome_died), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END, CASE WHEN nullif(trim(regexp_replace(lower(outcome_ltfu), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_ltfu: ' || nullif(trim(regexp_replace(lower(outcome_ltfu), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END, CASE WHEN nullif(trim(regexp_replace(lower(outcome_tf_out), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_tf_out: ' || nullif(trim(regexp_replace(lower(outcome_tf_out), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END, CASE WHEN nullif(trim(regexp_replace(lower(outcome_not_evaluated_2017), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_not_evaluated_2017: ' || nullif(trim(regexp_replace(lower(outcome_not_evaluated_2017), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END, CASE WHEN nullif(trim(regexp_replace(lower(outcome_sld_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_sld_2018: ' || nullif(trim(regexp_replace(lower(outcome_sld_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END], lambda x: x IS NOT NULL))), ' | '), '') AS outcome_key
FROM case_register
