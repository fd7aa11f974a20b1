SELECT * FROM typed_samples UNPIVOT (allele FOR slot IN (COLUMNS('hla_.*')))
