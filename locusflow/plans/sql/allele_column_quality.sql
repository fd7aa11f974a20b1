SELECT slot,
    count(*) FILTER (value IS NULL) AS n_missing,
    count(value) - count(allele) AS n_invalid,
    count(allele) AS n_valid,
    count(*) FILTER (allele <> value) AS n_rewritten,
    count(DISTINCT allele) AS n_alleles,
    first(value ORDER BY copies DESC, value)
        FILTER (value IS NOT NULL AND allele IS NULL) AS top_invalid
FROM (SELECT *, count(*) OVER (PARTITION BY slot, value) AS copies FROM slot_values)
GROUP BY slot
