SELECT typing_id, subject_id, typed_at, received_at,
    'HLA-' || upper(slot[5]) || '*'
        || array_to_string(regexp_extract_all(value, '\d+')[1:2], ':') AS allele
FROM (SELECT DISTINCT * FROM new_typings) UNPIVOT (value FOR slot IN (COLUMNS('hla_.*')))
WHERE regexp_matches(value || ':', '^([\s\v\x85\pZ]*\d{2,3}[\s\v\x85\pZ]*:){2}')
QUALIFY count(*) OVER (PARTITION BY typing_id) = 6
