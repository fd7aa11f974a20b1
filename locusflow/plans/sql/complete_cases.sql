SELECT * FROM normalize_alleles WHERE COLUMNS('hla_.*') IS NOT NULL
