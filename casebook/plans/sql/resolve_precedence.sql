-- Disease type (ptb over eptb over unclassified) and the 22 flags from all matched site evidence.
WITH sev AS (SELECT src_row, 'disease_site' AS original_column, disease_site AS raw_value, nullif(trim(regexp_replace(lower(disease_site), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value, 1 AS col_priority
FROM case_register WHERE disease_site IS NOT NULL
UNION ALL
SELECT src_row, 'disease_site_pulm_2018' AS original_column, disease_site_pulm_2018 AS raw_value, nullif(trim(regexp_replace(lower(disease_site_pulm_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value, 2 AS col_priority
FROM case_register WHERE disease_site_pulm_2018 IS NOT NULL
UNION ALL
SELECT src_row, 'disease_site_ep_2018' AS original_column, disease_site_ep_2018 AS raw_value, nullif(trim(regexp_replace(lower(disease_site_ep_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value, 3 AS col_priority
FROM case_register WHERE disease_site_ep_2018 IS NOT NULL),
ssl AS (
  SELECT original_column, nullif(trim(regexp_replace(lower(raw_value), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS key, lower(ptb_eptb) AS pe, type_disseminated, type_miliary, type_severe_paed, type_meningitis, type_potts, type_abscess, type_effusion, type_lymphadenitis, site_pulmonary, site_pleural, site_hilar_lns, site_cervical_lns, site_axillary_lns, site_inguinal_lns, site_abdominal, site_anal, site_pericardial, site_bone_joint, site_cns, site_gu, site_skin, site_ento FROM site_codes
), sm AS (
  SELECT sev.src_row, ssl.pe, ssl.type_disseminated, ssl.type_miliary, ssl.type_severe_paed, ssl.type_meningitis, ssl.type_potts, ssl.type_abscess, ssl.type_effusion, ssl.type_lymphadenitis, ssl.site_pulmonary, ssl.site_pleural, ssl.site_hilar_lns, ssl.site_cervical_lns, ssl.site_axillary_lns, ssl.site_inguinal_lns, ssl.site_abdominal, ssl.site_anal, ssl.site_pericardial, ssl.site_bone_joint, ssl.site_cns, ssl.site_gu, ssl.site_skin, ssl.site_ento
  FROM sev LEFT JOIN ssl ON ssl.original_column = sev.original_column AND ssl.key = sev.clean_value
), sper AS (
  SELECT src_row, TRUE AS has_any_disease_data,
         CASE WHEN bool_or(pe = 'ptb') THEN 'ptb' WHEN bool_or(pe = 'eptb') THEN 'eptb'
              WHEN bool_or(pe = 'unclassified') THEN 'unclassified' END AS ptb_eptb,
         coalesce(bool_or(type_disseminated = 1), FALSE) AS type_disseminated, coalesce(bool_or(type_miliary = 1), FALSE) AS type_miliary, coalesce(bool_or(type_severe_paed = 1), FALSE) AS type_severe_paed, coalesce(bool_or(type_meningitis = 1), FALSE) AS type_meningitis, coalesce(bool_or(type_potts = 1), FALSE) AS type_potts, coalesce(bool_or(type_abscess = 1), FALSE) AS type_abscess, coalesce(bool_or(type_effusion = 1), FALSE) AS type_effusion, coalesce(bool_or(type_lymphadenitis = 1), FALSE) AS type_lymphadenitis, coalesce(bool_or(site_pulmonary = 1), FALSE) AS site_pulmonary, coalesce(bool_or(site_pleural = 1), FALSE) AS site_pleural, coalesce(bool_or(site_hilar_lns = 1), FALSE) AS site_hilar_lns, coalesce(bool_or(site_cervical_lns = 1), FALSE) AS site_cervical_lns, coalesce(bool_or(site_axillary_lns = 1), FALSE) AS site_axillary_lns, coalesce(bool_or(site_inguinal_lns = 1), FALSE) AS site_inguinal_lns, coalesce(bool_or(site_abdominal = 1), FALSE) AS site_abdominal, coalesce(bool_or(site_anal = 1), FALSE) AS site_anal, coalesce(bool_or(site_pericardial = 1), FALSE) AS site_pericardial, coalesce(bool_or(site_bone_joint = 1), FALSE) AS site_bone_joint, coalesce(bool_or(site_cns = 1), FALSE) AS site_cns, coalesce(bool_or(site_gu = 1), FALSE) AS site_gu, coalesce(bool_or(site_skin = 1), FALSE) AS site_skin, coalesce(bool_or(site_ento = 1), FALSE) AS site_ento
  FROM sm GROUP BY src_row
), disease AS (
  SELECT r.src_row, sper.has_any_disease_data, sper.ptb_eptb, sper.type_disseminated, sper.type_miliary, sper.type_severe_paed, sper.type_meningitis, sper.type_potts, sper.type_abscess, sper.type_effusion, sper.type_lymphadenitis, sper.site_pulmonary, sper.site_pleural, sper.site_hilar_lns, sper.site_cervical_lns, sper.site_axillary_lns, sper.site_inguinal_lns, sper.site_abdominal, sper.site_anal, sper.site_pericardial, sper.site_bone_joint, sper.site_cns, sper.site_gu, sper.site_skin, sper.site_ento
  FROM case_register r LEFT JOIN sper USING (src_row)
)
SELECT * FROM disease
