SELECT cellid, action, descent,
    'HLA-' || upper(slot[5]) || '*'
        || array_to_string(regexp_extract_all(value, '\d+')[1:2], ':') AS allele
FROM refresh_raw_table UNPIVOT (value FOR slot IN (COLUMNS('hla_.*')))
JOIN descent_labels ON starts_with(ancestry, descent)
WHERE regexp_matches(value || ':', '^([\s\v\x85\pZ]*\d{2,3}[\s\v\x85\pZ]*:){2}')
QUALIFY count(*) OVER (PARTITION BY cellid) = 6
