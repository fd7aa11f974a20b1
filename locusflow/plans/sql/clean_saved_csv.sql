SELECT DISTINCT cellid, descent, alleles[1] AS hla_a_1, alleles[2] AS hla_a_2,
    alleles[3] AS hla_b_1, alleles[4] AS hla_b_2, alleles[5] AS hla_c_1, alleles[6] AS hla_c_2
FROM clean_csv_lines
WHERE cellid NOT IN (SELECT cellid FROM repeated_cellids WHERE raw_versions > 1)
