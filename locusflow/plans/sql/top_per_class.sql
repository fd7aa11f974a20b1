SELECT own.descent, own.rank, own.allele, own.n, own.percentage, other.rank AS other_rank
FROM carrier_frequency_by_class AS own
LEFT JOIN carrier_frequency_by_class AS other
    ON other.allele = own.allele AND other.descent <> own.descent
WHERE own.rank <= 5
