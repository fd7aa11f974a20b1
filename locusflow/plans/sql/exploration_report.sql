SELECT 'descents' AS section, rank, descent AS item, n, NULL::DOUBLE AS percentage
FROM descent_distribution
UNION ALL SELECT 'top_alleles', rank, allele, n, percentage FROM top_vocabulary
UNION ALL SELECT 'top_' || lower(descent), rank, allele, n, percentage FROM top_per_class
