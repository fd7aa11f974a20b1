SELECT descent, locus, count(*) AS n, count(*) FILTER (alleles = 1) AS homozygous,
    100 * homozygous / n AS percentage
FROM (
    SELECT cellid, descent, allele[5] AS locus, count(DISTINCT allele) AS alleles
    FROM typed_slots
    WHERE descent IS NOT NULL
    GROUP BY ALL
)
GROUP BY descent, locus
