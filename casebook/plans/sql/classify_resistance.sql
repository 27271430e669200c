-- Resistance status coded drtb, dstb, nr or unclassified.
SELECT src_row,
       CASE WHEN s IS NULL THEN NULL
            WHEN s IN ('n', 'no', 'none', 'nil', 'neg', 'negative', 'dstb', 'ds-tb', 'ds') THEN 'dstb'
            WHEN s IN ('u', 'unknown', 'nr', 'not recorded') THEN 'nr'
            WHEN regexp_matches(s, '\b(rr|mdr|xdr)\b') OR s IN ('r/r', '(r/r)') THEN 'drtb'
            ELSE 'unclassified' END AS drtb_clean
FROM (SELECT src_row, regexp_replace(nullif(trim(regexp_replace(lower(drtb_status_2018), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), ''), '\s+[0-9]{1,4}[/\-][0-9]{1,4}[/\-][0-9]{1,4}$', '') AS s
      FROM case_register)
