-- One register confirmation status from the hand-entered BC and CD marks.
SELECT src_row,
       CASE WHEN b IS NULL AND c IS NULL THEN NULL
            WHEN b IN ('bc', 'bd') AND (c IS NULL OR c = 'bc') THEN 'bc'
            WHEN c = 'cd' AND (b IS NULL OR b = 'cd') THEN 'cd'
            ELSE 'unclassified' END AS bc_cd_reg,
       coalesce(b IN ('bc', 'bd'), FALSE) AS bc_reg_bin
FROM (SELECT src_row, nullif(trim(regexp_replace(lower(disease_site_bc_2017), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS b, nullif(trim(regexp_replace(lower(disease_site_cd_2017), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS c FROM case_register)
