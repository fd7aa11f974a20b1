WITH RECURSIVE members AS (
    SELECT unnest([descent, 'all']) AS descent,
        list_distinct([hla_a_1, hla_a_2, hla_b_1, hla_b_2, hla_c_1, hla_c_2]) AS alleles
    FROM clean_cells WHERE descent <> 'Undefined'
), steps AS (
    SELECT descent, []::VARCHAR[] AS panel, 0::BIGINT AS newly_covered, 0::BIGINT AS covered,
        count(*) AS n
    FROM members GROUP BY descent
    UNION ALL
    SELECT descent, list_append(panel, allele), count(*), covered + count(*), n
    FROM (
        SELECT steps.*, unnest(alleles) AS allele
        FROM steps JOIN members USING (descent)
        WHERE 100 * covered < 95 * n AND NOT list_has_any(alleles, panel)
    )
    GROUP BY descent, panel, covered, n, allele
    QUALIFY row_number() OVER (PARTITION BY descent ORDER BY count(*) DESC, allele) = 1
)
SELECT descent, len(panel)::INT AS rank, panel[-1] AS allele, newly_covered, covered, n,
    100 * covered / n AS percentage
FROM steps WHERE len(panel) > 0
