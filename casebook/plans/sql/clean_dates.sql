-- Registration and start dates from spreadsheet serials or day/month/year text; years outside 1990..2030 are NULL.
SELECT src_row, r_d AS date_reg_clean, s_d AS date_start_clean FROM (
  SELECT src_row,
       regexp_replace(date_registered, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS r_t,
       regexp_extract_all(r_t, '[0-9]+') AS r_parts,
       CASE WHEN length(r_parts[1]) <= 9 THEN CAST(r_parts[1] AS BIGINT) END AS r_n1,
       CASE WHEN length(r_parts[2]) <= 9 THEN CAST(r_parts[2] AS BIGINT) END AS r_n2,
       CASE WHEN length(r_parts[3]) <= 9 THEN CAST(r_parts[3] AS BIGINT) END AS r_n3,
       CASE WHEN length(r_parts[3]) <= 2 THEN CASE WHEN r_n3 <= 68 THEN r_n3 + 2000 ELSE r_n3 + 1900 END ELSE r_n3 END AS r_y3,
       CASE WHEN length(r_parts[1]) <= 2 THEN CASE WHEN r_n1 <= 68 THEN r_n1 + 2000 ELSE r_n1 + 1900 END ELSE r_n1 END AS r_y1,
       CASE WHEN r_y3 BETWEEN 1 AND 9999 AND r_n2 BETWEEN 1 AND 12 AND r_n1 >= 1
                 AND r_n1 <= day(last_day(make_date(CAST(r_y3 AS INTEGER), CAST(r_n2 AS INTEGER), 1)))
            THEN make_date(CAST(r_y3 AS INTEGER), CAST(r_n2 AS INTEGER), CAST(r_n1 AS INTEGER)) END AS r_dmy,
       CASE WHEN r_y3 BETWEEN 1 AND 9999 AND r_n1 BETWEEN 1 AND 12 AND r_n2 >= 1
                 AND r_n2 <= day(last_day(make_date(CAST(r_y3 AS INTEGER), CAST(r_n1 AS INTEGER), 1)))
            THEN make_date(CAST(r_y3 AS INTEGER), CAST(r_n1 AS INTEGER), CAST(r_n2 AS INTEGER)) END AS r_mdy,
       CASE WHEN r_y1 BETWEEN 1 AND 9999 AND r_n2 BETWEEN 1 AND 12 AND r_n3 >= 1
                 AND r_n3 <= day(last_day(make_date(CAST(r_y1 AS INTEGER), CAST(r_n2 AS INTEGER), 1)))
            THEN make_date(CAST(r_y1 AS INTEGER), CAST(r_n2 AS INTEGER), CAST(r_n3 AS INTEGER)) END AS r_ymd,
       CASE WHEN regexp_full_match(r_t, '[0-9]+(\.[0-9]+)?')
            THEN CASE WHEN floor(CAST(r_t AS DOUBLE)) > 30000 AND floor(CAST(r_t AS DOUBLE)) <= 200000
                      THEN CAST(DATE '1899-12-30' + CAST(floor(CAST(r_t AS DOUBLE)) AS INTEGER) AS DATE) END
            ELSE CASE WHEN len(r_parts) = 3 THEN coalesce(r_dmy, r_mdy, r_ymd) END END AS r_any,
       CASE WHEN year(r_any) BETWEEN 1990 AND 2030 THEN r_any END AS r_d,
       regexp_replace(date_started, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS s_t,
       regexp_extract_all(s_t, '[0-9]+') AS s_parts,
       CASE WHEN length(s_parts[1]) <= 9 THEN CAST(s_parts[1] AS BIGINT) END AS s_n1,
       CASE WHEN length(s_parts[2]) <= 9 THEN CAST(s_parts[2] AS BIGINT) END AS s_n2,
       CASE WHEN length(s_parts[3]) <= 9 THEN CAST(s_parts[3] AS BIGINT) END AS s_n3,
       CASE WHEN length(s_parts[3]) <= 2 THEN CASE WHEN s_n3 <= 68 THEN s_n3 + 2000 ELSE s_n3 + 1900 END ELSE s_n3 END AS s_y3,
       CASE WHEN length(s_parts[1]) <= 2 THEN CASE WHEN s_n1 <= 68 THEN s_n1 + 2000 ELSE s_n1 + 1900 END ELSE s_n1 END AS s_y1,
       CASE WHEN s_y3 BETWEEN 1 AND 9999 AND s_n2 BETWEEN 1 AND 12 AND s_n1 >= 1
                 AND s_n1 <= day(last_day(make_date(CAST(s_y3 AS INTEGER), CAST(s_n2 AS INTEGER), 1)))
            THEN make_date(CAST(s_y3 AS INTEGER), CAST(s_n2 AS INTEGER), CAST(s_n1 AS INTEGER)) END AS s_dmy,
       CASE WHEN s_y3 BETWEEN 1 AND 9999 AND s_n1 BETWEEN 1 AND 12 AND s_n2 >= 1
                 AND s_n2 <= day(last_day(make_date(CAST(s_y3 AS INTEGER), CAST(s_n1 AS INTEGER), 1)))
            THEN make_date(CAST(s_y3 AS INTEGER), CAST(s_n1 AS INTEGER), CAST(s_n2 AS INTEGER)) END AS s_mdy,
       CASE WHEN s_y1 BETWEEN 1 AND 9999 AND s_n2 BETWEEN 1 AND 12 AND s_n3 >= 1
                 AND s_n3 <= day(last_day(make_date(CAST(s_y1 AS INTEGER), CAST(s_n2 AS INTEGER), 1)))
            THEN make_date(CAST(s_y1 AS INTEGER), CAST(s_n2 AS INTEGER), CAST(s_n3 AS INTEGER)) END AS s_ymd,
       CASE WHEN regexp_full_match(s_t, '[0-9]+(\.[0-9]+)?')
            THEN CASE WHEN floor(CAST(s_t AS DOUBLE)) > 30000 AND floor(CAST(s_t AS DOUBLE)) <= 200000
                      THEN CAST(DATE '1899-12-30' + CAST(floor(CAST(s_t AS DOUBLE)) AS INTEGER) AS DATE) END
            ELSE CASE WHEN len(s_parts) = 3 THEN coalesce(s_dmy, s_mdy, s_ymd) END END AS s_any,
       CASE WHEN year(s_any) BETWEEN 1990 AND 2030 THEN s_any END AS s_d
  FROM case_register)
