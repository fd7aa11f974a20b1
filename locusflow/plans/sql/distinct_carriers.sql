SELECT cellid, descent, allele, count(*)::INT AS copies FROM unpivot_alleles GROUP BY ALL
