-- Local quadratic fit at every month, tricube weights over the nearest floor(0.2 * n) months, by brute force over all pairs.
WITH mc AS (WITH d AS (
  SELECT date_trunc('month', r_d) AS m FROM (
    SELECT regexp_replace(date_registered, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS r_t,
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
       CASE WHEN year(r_any) BETWEEN 1990 AND 2030 THEN r_any END AS r_d, name, tb_no FROM case_register) WHERE (nullif(trim(regexp_replace(lower(name), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL) AND (nullif(trim(regexp_replace(lower(tb_no), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') IS NOT NULL)
), c AS (SELECT m, count(*) AS n FROM d WHERE m IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(unnest(range(DATE '1998-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS DATE) AS month_date)
SELECT s.month_date, coalesce(c.n, 0) AS n FROM spine s LEFT JOIN c ON c.m = s.month_date),
s AS (SELECT month_date, n, CAST(datediff('month', DATE '1998-01-01', month_date) AS DOUBLE) AS x, CAST(n AS DOUBLE) AS y FROM mc),
q AS (SELECT CAST(greatest(floor(0.2 * count(*)), 1) AS BIGINT) AS q FROM s),
pairs AS (
  SELECT a.month_date, a.x AS x0, b.x AS xi, b.y AS yi, abs(b.x - a.x) AS dist,
         row_number() OVER (PARTITION BY a.month_date ORDER BY abs(b.x - a.x), b.x) AS rk
  FROM s a, s b
), h AS (SELECT p.month_date, max(dist) FILTER (WHERE rk = q.q) AS h FROM pairs p, q GROUP BY 1),
w AS (
  SELECT p.month_date, p.xi - p.x0 AS t, p.yi AS y,
         CASE WHEN h.h > 0 AND p.dist / h.h < 1 THEN pow(1 - pow(p.dist / h.h, 3), 3) ELSE 0 END AS w
  FROM pairs p JOIN h USING (month_date)
), m AS (
  SELECT month_date, sum(w) AS s0, sum(w * t) AS s1, sum(w * t * t) AS s2, sum(w * t * t * t) AS s3,
         sum(w * t * t * t * t) AS s4, sum(w * y) AS r0, sum(w * t * y) AS r1, sum(w * t * t * y) AS r2,
         count(*) FILTER (WHERE w > 0) AS npos
  FROM w GROUP BY 1
), d AS (
  SELECT month_date, npos,
         s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det,
         r0 * (s2 * s4 - s3 * s3) - s1 * (r1 * s4 - s3 * r2) + s2 * (r1 * s3 - s2 * r2) AS det0
  FROM m
)
SELECT s.month_date, s.n, CASE WHEN d.npos >= 3 AND abs(d.det) > 1e-12 THEN d.det0 / d.det END AS fitted
FROM s JOIN d USING (month_date)
