-- Disease-site cells as long evidence rows with their source priority.
SELECT src_row, 'disease_site' AS original_column, disease_site AS raw_value, nullif(trim(regexp_replace(lower(disease_site), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value, 1 AS col_priority
FROM case_register WHERE disease_site IS NOT NULL
UNION ALL
SELECT src_row, 'disease_site_pulm_2018' AS original_column, disease_site_pulm_2018 AS raw_value, nullif(trim(regexp_replace(lower(disease_site_pulm_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value, 2 AS col_priority
FROM case_register WHERE disease_site_pulm_2018 IS NOT NULL
UNION ALL
SELECT src_row, 'disease_site_ep_2018' AS original_column, disease_site_ep_2018 AS raw_value, nullif(trim(regexp_replace(lower(disease_site_ep_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value, 3 AS col_priority
FROM case_register WHERE disease_site_ep_2018 IS NOT NULL
