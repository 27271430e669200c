-- The coding lookup with normalised keys and codes checked against each vocabulary.
SELECT code_id, vocabulary, original_column,
       CASE WHEN vocabulary IN ('category', 'smear', 'xpert', 'culture') THEN nullif(trim(regexp_replace(lower(raw_value), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') ELSE clean_value END AS key,
       CASE WHEN vocabulary = 'category' THEN CASE WHEN c IN ('new', 'relapse', 'failure', 'ltfu', 'tf_in', 'other', 'unknown', 'unclassified') THEN c END
            WHEN vocabulary = 'regimen' THEN CASE WHEN c IN ('cat1', 'cat2', 'cat3', 'unclassified') THEN c END
            WHEN vocabulary = 'outcome' THEN CASE WHEN c IN ('cured', 'completed', 'failed', 'died', 'ltfu', 'tf_out', 'ne', 'sld', 'unclassified') THEN c END
            ELSE c END AS code_valid
FROM (SELECT *, nullif(trim(regexp_replace(lower(code), '[\t\n\x{0B}\f\r\x{85}\p{Z}]+', ' ', 'g')), '') AS c FROM term_codes)
