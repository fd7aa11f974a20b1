SELECT cellid, is_test, label, string_agg(flag, '' ORDER BY rank) AS flags
FROM allele_flags
GROUP BY ALL
