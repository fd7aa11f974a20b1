SELECT cellid, descent,
    list('HLA-' || upper(slot[5]) || '*'
        || array_to_string(regexp_extract_all(value, '\d+')[1:2], ':') ORDER BY slot) AS alleles
FROM csv_scan UNPIVOT (value FOR slot IN (COLUMNS('hla_.*')))
JOIN descent_labels ON starts_with(ancestry, descent)
WHERE cellid <> '' AND regexp_matches(value || ':', '^([\s\v\x85\pZ]*\d{2,3}[\s\v\x85\pZ]*:){2}')
GROUP BY file_name, line_no, cellid, descent
HAVING count(*) = 6
