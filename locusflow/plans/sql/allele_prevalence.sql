SELECT * EXCLUDE (allele) FROM carriers_by_set_and_class WHERE allele = 'HLA-C*07:01'
