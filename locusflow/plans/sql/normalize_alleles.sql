SELECT cellid, ancestry,
    nullif(regexp_replace(regexp_extract(COLUMNS('hla_.*'),
        '^([\s\v\x85\pZ]*\d{2,3}[\s\v\x85\pZ]*:[\s\v\x85\pZ]*\d{2,3}[\s\v\x85\pZ]*)(:|$)', 1),
        '[^\d:]', '', 'g'), '') AS '\0'
FROM (SELECT DISTINCT * FROM raw_cells)
