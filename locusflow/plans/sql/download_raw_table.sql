SELECT nullif(COLUMNS('^(cellid|ancestry|hla_.*)$'), 'NA') AS '\0'
FROM fetch_records
WHERE error IS NULL
