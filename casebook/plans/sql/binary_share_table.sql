-- Per year: pulmonary counts, totals and shares for the hub, the outer islands and both.
WITH islands AS (SELECT DISTINCT island_name AS n FROM geo_codes UNION SELECT 'unclassified'),
villages AS (SELECT DISTINCT village_name AS n FROM geo_codes),
lk AS (
  SELECT original_column, nullif(trim(regexp_replace(lower(raw_value), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS key, code_id,
         CASE WHEN island_manual IN (SELECT n FROM islands) THEN island_manual END AS island,
         CASE WHEN st_village_manual IN (SELECT n FROM villages) THEN st_village_manual END AS st_village,
         CASE WHEN nt_village_manual IN (SELECT n FROM villages) THEN nt_village_manual END AS nt_village
  FROM address_codes
), best AS (
  SELECT original_column, key, arg_min(island, code_id) FILTER (WHERE island IS NOT NULL) AS island,
         arg_min(st_village, code_id) FILTER (WHERE st_village IS NOT NULL) AS st_village,
         arg_min(nt_village, code_id) FILTER (WHERE nt_village IS NOT NULL) AS nt_village
  FROM lk WHERE key IS NOT NULL GROUP BY 1, 2
), ev AS (
  SELECT r.src_row, a.island AS i1, a.st_village AS s1, a.nt_village AS n1, t.island AS i2, t.st_village AS s2, t.nt_village AS n2
  FROM case_register r
  LEFT JOIN best a ON a.original_column = 'address' AND a.key = nullif(trim(regexp_replace(lower(r.address), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')
  LEFT JOIN best t ON t.original_column = 'treatment_unit' AND t.key = nullif(trim(regexp_replace(lower(r.treatment_unit), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')
), places AS (
  SELECT src_row, coalesce(i1, i2) AS island, coalesce(s1, s2) AS st_village, coalesce(n1, n2) AS nt_village FROM ev
), dim AS (
  SELECT island_name, arg_min(division_name, island_code) AS division_name, arg_min(division_code, island_code) AS division_code,
         min(island_code) AS island_code
  FROM geo_codes GROUP BY 1
), enriched AS (
  SELECT p.src_row, p.island,
         CASE WHEN p.island = 'unclassified' THEN 'unclassified' ELSE d.division_name END AS division,
         CASE WHEN p.island = 'unclassified' THEN 'unclassified' ELSE d.division_code END AS division_code,
         CASE WHEN p.island = 'unclassified' THEN 'unclassified' ELSE d.island_code END AS island_code,
         CASE WHEN p.island IS NULL THEN NULL WHEN p.island = 'south tera' THEN 'st'
              WHEN p.island = 'unclassified' THEN 'unclassified' ELSE 'oi' END AS oi_st,
         p.st_village, p.nt_village,
         coalesce(p.island = 'south tera', FALSE) AS island_st_bin, coalesce(p.island = 'north tera', FALSE) AS island_nt_bin,
         CASE WHEN p.st_village = 'unclassified' THEN 'unclassified'
              WHEN p.island = 'south tera' AND p.st_village = 'bekoa' THEN 'bkc'
              WHEN p.island = 'south tera' AND p.st_village IS NOT NULL THEN 'tuc'
              WHEN p.island = 'north tera' THEN 'ntc' END AS council
  FROM places p LEFT JOIN dim d ON d.island_name = p.island
), sev AS (SELECT src_row, 'disease_site' AS original_column, disease_site AS raw_value, nullif(trim(regexp_replace(lower(disease_site), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_value, 1 AS col_priority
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
), conf AS (
  SELECT src_row, CASE WHEN dx_cat = 'pos' OR bin THEN 'bc' WHEN reg = 'cd' OR dx_cat = 'neg' THEN 'cd' WHEN reg = 'unclassified' OR dx_cat = 'unclassified' THEN 'unclassified' END AS bc_cd_dx_comp, CASE WHEN all_cat = 'pos' OR bin THEN 'bc' WHEN reg = 'cd' OR all_cat = 'neg' THEN 'cd' WHEN reg = 'unclassified' OR all_cat = 'unclassified' THEN 'unclassified' END AS bc_cd_all_comp FROM (
    SELECT src_row, CASE WHEN b IS NULL AND c IS NULL THEN NULL WHEN b IN ('bc', 'bd') AND (c IS NULL OR c = 'bc') THEN 'bc' WHEN c = 'cd' AND (b IS NULL OR b = 'cd') THEN 'cd' ELSE 'unclassified' END AS reg, coalesce(b IN ('bc', 'bd'), FALSE) AS bin,
           CASE WHEN dx IS NULL OR dx = '' THEN NULL WHEN regexp_matches(regexp_replace(dx, 'not\s*detected', ' ', 'g'), '\b(scanty|sc|pos|positive|tx|trace|tnr|t|ti|detected|rr)\b|(^|[^0-9])[123]\+([^0-9]|$)|\b[0-9]+\s*(afb\b|/\s*100\s*field)|ve\+|\bc/p\b|\btl\)|rif\s*resist|culture\s*pos|rr\s*tb\s*detected') THEN 'pos' WHEN regexp_matches(dx, '\bneg|\b(n|nd)\b|not\s*detected') THEN 'neg' ELSE 'unclassified' END AS dx_cat, CASE WHEN al IS NULL OR al = '' THEN NULL WHEN regexp_matches(regexp_replace(al, 'not\s*detected', ' ', 'g'), '\b(scanty|sc|pos|positive|tx|trace|tnr|t|ti|detected|rr)\b|(^|[^0-9])[123]\+([^0-9]|$)|\b[0-9]+\s*(afb\b|/\s*100\s*field)|ve\+|\bc/p\b|\btl\)|rif\s*resist|culture\s*pos|rr\s*tb\s*detected') THEN 'pos' WHEN regexp_matches(al, '\bneg|\b(n|nd)\b|not\s*detected') THEN 'neg' ELSE 'unclassified' END AS all_cat
    FROM (SELECT src_row, nullif(trim(regexp_replace(lower(disease_site_bc_2017), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS b, nullif(trim(regexp_replace(lower(disease_site_cd_2017), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS c,
                 nullif(concat_ws(' | ', nullif(trim(regexp_replace(lower(sm_0_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(gx_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')), '') AS dx, nullif(concat_ws(' | ', nullif(trim(regexp_replace(lower(sm_0_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_2_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_5_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_6_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_8_result), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_2_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(sm_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(gx_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_0_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_2_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_5_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), nullif(trim(regexp_replace(lower(c_end_result_2023), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')), '') AS al FROM case_register))
),
ab AS (WITH a AS (
  SELECT src_row, CAST(CASE WHEN regexp_full_match(a, '[0-9]+') THEN CAST(a AS DOUBLE)
            WHEN regexp_full_match(a, '[0-9]+\s*/\s*52') THEN 1
            WHEN regexp_full_match(a, '[0-9]+\s*/\s*12') THEN ceil(CAST(regexp_extract(a, '^([0-9]+)', 1) AS DOUBLE) / 12)
            WHEN regexp_matches(a, '^[0-9]+\s*m') THEN ceil(CAST(regexp_extract(a, '^([0-9]+)', 1) AS DOUBLE) / 12)
            WHEN regexp_full_match(a, '[0-9]+\+') THEN CAST(regexp_extract(a, '^([0-9]+)', 1) AS DOUBLE)
       END AS DOUBLE) AS age FROM (SELECT src_row, regexp_replace(age, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS a FROM case_register)
), m AS (SELECT CAST(floor(max(age) / 10) * 10 AS BIGINT) AS top FROM a)
SELECT src_row,
       CASE WHEN age IS NULL THEN NULL WHEN age >= top THEN CAST(top AS VARCHAR) || '+'
            ELSE CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR) || '-' || CAST(CAST(floor(age / 10) * 10 + 9 AS BIGINT) AS VARCHAR) END AS age_group_10yr,
       CASE WHEN age IS NULL THEN NULL WHEN age >= 65 THEN '65+' WHEN age >= 55 AND age < 65 THEN '55-64' WHEN age >= 45 AND age < 55 THEN '45-54' WHEN age >= 35 AND age < 45 THEN '35-44' WHEN age >= 25 AND age < 35 THEN '25-34' WHEN age >= 15 AND age < 25 THEN '15-24' WHEN age >= 5 AND age < 15 THEN '5-14' WHEN age >= 0 AND age < 5 THEN '0-4' ELSE 'unclassified' END AS age_group_who,
       CASE WHEN age IS NULL THEN NULL WHEN age >= 65 THEN '65+' WHEN age >= 55 AND age < 65 THEN '55-64' WHEN age >= 45 AND age < 55 THEN '45-54' WHEN age >= 35 AND age < 45 THEN '35-44' WHEN age >= 25 AND age < 35 THEN '25-34' WHEN age >= 20 AND age < 25 THEN '20-24' WHEN age >= 15 AND age < 20 THEN '15-19' WHEN age >= 10 AND age < 15 THEN '10-14' WHEN age >= 5 AND age < 10 THEN '5-9' WHEN age >= 0 AND age < 5 THEN '0-4' ELSE 'unclassified' END AS age_group_new
FROM a, m), cc AS (WITH lk AS (
  SELECT original_column, key, CASE WHEN count(DISTINCT coalesce(c, '<null>')) = 1 THEN min(c) END AS code
  FROM (SELECT original_column, nullif(trim(regexp_replace(lower(raw_value), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS key,
               CASE WHEN nullif(trim(regexp_replace(lower(code), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IN ('new', 'relapse', 'failure', 'ltfu', 'tf_in', 'other', 'unknown', 'unclassified')
                    THEN nullif(trim(regexp_replace(lower(code), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END AS c
        FROM term_codes WHERE vocabulary = 'category')
  WHERE key IS NOT NULL GROUP BY 1, 2
), marks AS (
  SELECT src_row, 'cat_new' AS original_column, cat_new AS raw_value, nullif(trim(regexp_replace(lower(cat_new), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS key FROM case_register WHERE nullif(trim(regexp_replace(lower(cat_new), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL
  UNION ALL
  SELECT src_row, 'cat_relapse' AS original_column, cat_relapse AS raw_value, nullif(trim(regexp_replace(lower(cat_relapse), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS key FROM case_register WHERE nullif(trim(regexp_replace(lower(cat_relapse), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL
  UNION ALL
  SELECT src_row, 'cat_other' AS original_column, cat_other AS raw_value, nullif(trim(regexp_replace(lower(cat_other), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS key FROM case_register WHERE nullif(trim(regexp_replace(lower(cat_other), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL
), coded AS (
  SELECT m.src_row, m.original_column, m.raw_value, lk.code AS cat_code
  FROM marks m LEFT JOIN lk ON lk.original_column = m.original_column AND lk.key = m.key
), per AS (
  SELECT src_row, count(DISTINCT cat_code) AS k, min(cat_code) AS c FROM coded GROUP BY 1
)
SELECT r.src_row, CASE WHEN per.k = 1 THEN per.c END AS cat_clean, coalesce(per.k >= 2, FALSE) AS conflict
FROM case_register r LEFT JOIN per USING (src_row)), rs AS (SELECT src_row,
       CASE WHEN s IS NULL THEN NULL
            WHEN s IN ('n', 'no', 'none', 'nil', 'neg', 'negative', 'dstb', 'ds-tb', 'ds') THEN 'dstb'
            WHEN s IN ('u', 'unknown', 'nr', 'not recorded') THEN 'nr'
            WHEN regexp_matches(s, '\b(rr|mdr|xdr)\b') OR s IN ('r/r', '(r/r)') THEN 'drtb'
            ELSE 'unclassified' END AS drtb_clean
FROM (SELECT src_row, regexp_replace(nullif(trim(regexp_replace(lower(drtb_status_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), '\s+[0-9]{1,4}[/\-][0-9]{1,4}[/\-][0-9]{1,4}$', '') AS s
      FROM case_register)), mo AS (WITH auto AS (
  SELECT src_row, outcome_key, CAST(nullif(n, 0) AS INTEGER) AS outcome_n,
         CASE WHEN o_d IS NOT NULL THEN code END AS outcome_auto, o_d AS outcome_date_auto
  FROM (SELECT src_row,
               nullif(array_to_string(list_sort(list_distinct(list_filter([CASE WHEN nullif(trim(regexp_replace(lower(outcome_cured), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_cured: ' || nullif(trim(regexp_replace(lower(outcome_cured), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END, CASE WHEN nullif(trim(regexp_replace(lower(outcome_complete), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_complete: ' || nullif(trim(regexp_replace(lower(outcome_complete), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END, CASE WHEN nullif(trim(regexp_replace(lower(outcome_failure), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_failure: ' || nullif(trim(regexp_replace(lower(outcome_failure), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END, CASE WHEN nullif(trim(regexp_replace(lower(outcome_died), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_died: ' || nullif(trim(regexp_replace(lower(outcome_died), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END, CASE WHEN nullif(trim(regexp_replace(lower(outcome_ltfu), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_ltfu: ' || nullif(trim(regexp_replace(lower(outcome_ltfu), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END, CASE WHEN nullif(trim(regexp_replace(lower(outcome_tf_out), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_tf_out: ' || nullif(trim(regexp_replace(lower(outcome_tf_out), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END, CASE WHEN nullif(trim(regexp_replace(lower(outcome_not_evaluated_2017), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_not_evaluated_2017: ' || nullif(trim(regexp_replace(lower(outcome_not_evaluated_2017), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END, CASE WHEN nullif(trim(regexp_replace(lower(outcome_sld_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL THEN 'outcome_sld_2018: ' || nullif(trim(regexp_replace(lower(outcome_sld_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END], lambda x: x IS NOT NULL))), ' | '), '') AS outcome_key,
               list_filter([{'code': 'cured', 'value': nullif(trim(regexp_replace(lower(outcome_cured), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')}, {'code': 'completed', 'value': nullif(trim(regexp_replace(lower(outcome_complete), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')}, {'code': 'failed', 'value': nullif(trim(regexp_replace(lower(outcome_failure), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')}, {'code': 'died', 'value': nullif(trim(regexp_replace(lower(outcome_died), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')}, {'code': 'ltfu', 'value': nullif(trim(regexp_replace(lower(outcome_ltfu), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')}, {'code': 'tf_out', 'value': nullif(trim(regexp_replace(lower(outcome_tf_out), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')}, {'code': 'ne', 'value': nullif(trim(regexp_replace(lower(outcome_not_evaluated_2017), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')}, {'code': 'sld', 'value': nullif(trim(regexp_replace(lower(outcome_sld_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '')}], lambda x: x.value IS NOT NULL) AS cells, len(cells) AS n,
               CASE WHEN n = 1 THEN cells[1].value END AS v, CASE WHEN n = 1 THEN cells[1].code END AS code,
               regexp_replace(v, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS o_t,
       regexp_extract_all(o_t, '[0-9]+') AS o_parts,
       CASE WHEN length(o_parts[1]) <= 9 THEN CAST(o_parts[1] AS BIGINT) END AS o_n1,
       CASE WHEN length(o_parts[2]) <= 9 THEN CAST(o_parts[2] AS BIGINT) END AS o_n2,
       CASE WHEN length(o_parts[3]) <= 9 THEN CAST(o_parts[3] AS BIGINT) END AS o_n3,
       CASE WHEN length(o_parts[3]) <= 2 THEN CASE WHEN o_n3 <= 68 THEN o_n3 + 2000 ELSE o_n3 + 1900 END ELSE o_n3 END AS o_y3,
       CASE WHEN length(o_parts[1]) <= 2 THEN CASE WHEN o_n1 <= 68 THEN o_n1 + 2000 ELSE o_n1 + 1900 END ELSE o_n1 END AS o_y1,
       CASE WHEN o_y3 BETWEEN 1 AND 9999 AND o_n2 BETWEEN 1 AND 12 AND o_n1 >= 1
                 AND o_n1 <= day(last_day(make_date(CAST(o_y3 AS INTEGER), CAST(o_n2 AS INTEGER), 1)))
            THEN make_date(CAST(o_y3 AS INTEGER), CAST(o_n2 AS INTEGER), CAST(o_n1 AS INTEGER)) END AS o_dmy,
       CASE WHEN o_y3 BETWEEN 1 AND 9999 AND o_n1 BETWEEN 1 AND 12 AND o_n2 >= 1
                 AND o_n2 <= day(last_day(make_date(CAST(o_y3 AS INTEGER), CAST(o_n1 AS INTEGER), 1)))
            THEN make_date(CAST(o_y3 AS INTEGER), CAST(o_n1 AS INTEGER), CAST(o_n2 AS INTEGER)) END AS o_mdy,
       CASE WHEN o_y1 BETWEEN 1 AND 9999 AND o_n2 BETWEEN 1 AND 12 AND o_n3 >= 1
                 AND o_n3 <= day(last_day(make_date(CAST(o_y1 AS INTEGER), CAST(o_n2 AS INTEGER), 1)))
            THEN make_date(CAST(o_y1 AS INTEGER), CAST(o_n2 AS INTEGER), CAST(o_n3 AS INTEGER)) END AS o_ymd,
       CASE WHEN regexp_full_match(o_t, '[0-9]+(\.[0-9]+)?')
            THEN CASE WHEN floor(CAST(o_t AS DOUBLE)) > 30000 AND floor(CAST(o_t AS DOUBLE)) <= 200000
                      THEN CAST(DATE '1899-12-30' + CAST(floor(CAST(o_t AS DOUBLE)) AS INTEGER) AS DATE) END
            ELSE CASE WHEN len(o_parts) = 3 THEN coalesce(o_dmy, o_mdy, o_ymd) END END AS o_any,
       CASE WHEN year(o_any) BETWEEN 1990 AND 2030 THEN o_any END AS o_d
        FROM case_register)
), man AS (
  SELECT array_to_string(list_sort(string_split(clean_value, ' | ')), ' | ') AS key,
         CASE WHEN nullif(trim(regexp_replace(lower(code), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IN ('cured', 'completed', 'failed', 'died', 'ltfu', 'tf_out', 'ne', 'sld', 'unclassified')
              THEN nullif(trim(regexp_replace(lower(code), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') END AS code_valid, code_date
  FROM term_codes WHERE vocabulary = 'outcome' AND clean_value IS NOT NULL
), mu AS (
  SELECT key, CASE WHEN count(DISTINCT to_json({'c': code_valid, 'd': code_date})) = 1 THEN first(code_valid) END AS code,
         CASE WHEN count(DISTINCT to_json({'c': code_valid, 'd': code_date})) = 1 THEN first(code_date) END AS code_date
  FROM man GROUP BY key
), mp AS (SELECT key, code, code_date, regexp_replace(code_date, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS m_t,
       regexp_extract_all(m_t, '[0-9]+') AS m_parts,
       CASE WHEN length(m_parts[1]) <= 9 THEN CAST(m_parts[1] AS BIGINT) END AS m_n1,
       CASE WHEN length(m_parts[2]) <= 9 THEN CAST(m_parts[2] AS BIGINT) END AS m_n2,
       CASE WHEN length(m_parts[3]) <= 9 THEN CAST(m_parts[3] AS BIGINT) END AS m_n3,
       CASE WHEN length(m_parts[3]) <= 2 THEN CASE WHEN m_n3 <= 68 THEN m_n3 + 2000 ELSE m_n3 + 1900 END ELSE m_n3 END AS m_y3,
       CASE WHEN length(m_parts[1]) <= 2 THEN CASE WHEN m_n1 <= 68 THEN m_n1 + 2000 ELSE m_n1 + 1900 END ELSE m_n1 END AS m_y1,
       CASE WHEN m_y3 BETWEEN 1 AND 9999 AND m_n2 BETWEEN 1 AND 12 AND m_n1 >= 1
                 AND m_n1 <= day(last_day(make_date(CAST(m_y3 AS INTEGER), CAST(m_n2 AS INTEGER), 1)))
            THEN make_date(CAST(m_y3 AS INTEGER), CAST(m_n2 AS INTEGER), CAST(m_n1 AS INTEGER)) END AS m_dmy,
       CASE WHEN m_y3 BETWEEN 1 AND 9999 AND m_n1 BETWEEN 1 AND 12 AND m_n2 >= 1
                 AND m_n2 <= day(last_day(make_date(CAST(m_y3 AS INTEGER), CAST(m_n1 AS INTEGER), 1)))
            THEN make_date(CAST(m_y3 AS INTEGER), CAST(m_n1 AS INTEGER), CAST(m_n2 AS INTEGER)) END AS m_mdy,
       CASE WHEN m_y1 BETWEEN 1 AND 9999 AND m_n2 BETWEEN 1 AND 12 AND m_n3 >= 1
                 AND m_n3 <= day(last_day(make_date(CAST(m_y1 AS INTEGER), CAST(m_n2 AS INTEGER), 1)))
            THEN make_date(CAST(m_y1 AS INTEGER), CAST(m_n2 AS INTEGER), CAST(m_n3 AS INTEGER)) END AS m_ymd,
       CASE WHEN regexp_full_match(m_t, '[0-9]+(\.[0-9]+)?')
            THEN CASE WHEN floor(CAST(m_t AS DOUBLE)) > 30000 AND floor(CAST(m_t AS DOUBLE)) <= 200000
                      THEN CAST(DATE '1899-12-30' + CAST(floor(CAST(m_t AS DOUBLE)) AS INTEGER) AS DATE) END
            ELSE CASE WHEN len(m_parts) = 3 THEN coalesce(m_dmy, m_mdy, m_ymd) END END AS m_any,
       CASE WHEN year(m_any) BETWEEN 1990 AND 2030 THEN m_any END AS m_d FROM mu)
SELECT a.src_row,
       coalesce(mp.code, a.outcome_auto, CASE WHEN a.outcome_key IS NOT NULL THEN 'unclassified' END) AS outcome_clean,
       CASE WHEN mp.key IS NOT NULL AND mp.code_date IS NOT NULL THEN mp.m_d ELSE a.outcome_date_auto END AS outcome_date
FROM auto a LEFT JOIN mp ON mp.key = a.outcome_key),
cases AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(r.reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '[0-9]{1,9}') THEN CAST(regexp_replace(r.reg_year, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS INTEGER) END AS year,
         CASE WHEN lower(regexp_replace(r.sex, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('m', 'male', 'mn') THEN 'male'
              WHEN lower(regexp_replace(r.sex, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('f', 'female') THEN 'female'
              WHEN regexp_replace(r.sex, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') = '' OR r.sex IS NULL THEN NULL ELSE 'unclassified' END AS sex_clean,
         e.oi_st, ab.age_group_10yr, ab.age_group_new, cc.cat_clean, d.ptb_eptb, conf.bc_cd_dx_comp,
         rs.drtb_clean, mo.outcome_clean
  FROM case_register r JOIN enriched e USING (src_row) JOIN disease d USING (src_row) JOIN conf USING (src_row)
  JOIN ab USING (src_row) JOIN cc USING (src_row) JOIN rs USING (src_row) JOIN mo USING (src_row)
  WHERE (nullif(trim(regexp_replace(lower(r.name), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AND (nullif(trim(regexp_replace(lower(r.tb_no), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL)
), c AS (
  SELECT year, oi_st, coalesce(ptb_eptb = 'ptb', FALSE) AS f FROM cases WHERE oi_st IN ('st', 'oi') AND year IS NOT NULL
), yrs AS (
  SELECT CAST(unnest(range(greatest(min(year), 1998), least(max(year), 2024) + 1)) AS INTEGER) AS year FROM c
), a AS (
  SELECT year, count(*) FILTER (WHERE oi_st = 'st' AND f) AS cases_st, count(*) FILTER (WHERE oi_st = 'st') AS total_st,
         count(*) FILTER (WHERE oi_st = 'oi' AND f) AS cases_oi, count(*) FILTER (WHERE oi_st = 'oi') AS total_oi
  FROM c GROUP BY 1
), z AS (
  SELECT y.year, coalesce(cases_st, 0) AS cases_st, coalesce(total_st, 0) AS total_st,
         coalesce(cases_oi, 0) AS cases_oi, coalesce(total_oi, 0) AS total_oi
  FROM yrs y LEFT JOIN a USING (year)
)
SELECT year, cases_st, total_st, CASE WHEN total_st <> 0 THEN cases_st / total_st END AS share_st,
       cases_oi, total_oi, CASE WHEN total_oi <> 0 THEN cases_oi / total_oi END AS share_oi,
       cases_st + cases_oi AS cases_all, total_st + total_oi AS total_all,
       CASE WHEN total_st + total_oi <> 0 THEN (cases_st + cases_oi) / (total_st + total_oi) END AS share_all
FROM z
