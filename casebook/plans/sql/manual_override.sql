-- Final outcome and date: manual coding over the automatic result, else 'unclassified' when a key exists.
WITH auto AS (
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
FROM auto a LEFT JOIN mp ON mp.key = a.outcome_key
