SELECT rank, allele, regexp_replace(lower(allele), '[-*:]', '_', 'g') AS feature_name, n, percentage
FROM carrier_frequency
WHERE rank <= 100
