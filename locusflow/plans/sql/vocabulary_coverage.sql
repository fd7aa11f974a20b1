WITH best_ranks AS (
    SELECT is_test, best_rank, count(*) AS samples
    FROM (
        SELECT cellid, is_test, min(rank) AS best_rank
        FROM split_slots LEFT JOIN carrier_frequency USING (allele)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT rank AS vocabulary_size, allele,
    coalesce(sum(samples) FILTER (NOT is_test), 0)::BIGINT AS train_dropped,
    coalesce(sum(samples) FILTER (is_test), 0)::BIGINT AS test_dropped
FROM carrier_frequency LEFT JOIN best_ranks ON best_rank > rank OR best_rank IS NULL
GROUP BY rank, allele
