SELECT cellid, slot, value, allele
FROM (SELECT DISTINCT * FROM raw_cells)
    UNPIVOT INCLUDE NULLS (value FOR slot IN (COLUMNS('hla_.*')))
JOIN (
    SELECT * FROM normalize_alleles UNPIVOT INCLUDE NULLS (allele FOR slot IN (COLUMNS('hla_.*')))
) USING (cellid, slot)
