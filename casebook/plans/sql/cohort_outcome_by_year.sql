-- Outcome shares per registration year and area; places come from the reviewed address lookup.
WITH address_codes AS (SELECT * FROM address_codes_reviewed),
cases AS (
  SELECT v.reg_year AS year, p.oi_st AS area, coalesce(o.outcome_clean, 'not recorded') AS outcome
  FROM {{valid_records}} v JOIN {{hierarchy_enrich}} p USING (src_row) JOIN {{manual_override}} o USING (src_row)
  WHERE v.reg_year BETWEEN 1998 AND 2025 AND p.oi_st IN ('st', 'oi')
), totals AS (SELECT year, area, count(*) AS total FROM cases GROUP BY ALL),
counts AS (
  SELECT year, area, outcome, count(*) AS n FROM cases GROUP BY ALL
  UNION ALL
  SELECT year, area, 'treatment successful', count(*) FILTER (outcome IN ('cured', 'completed')) FROM cases GROUP BY ALL
)
SELECT year, area, outcome, n, total, n / total AS share FROM counts JOIN totals USING (year, area)
