WITH slots AS (
    SELECT * FROM typed_slots JOIN folds_of_all_descents USING (cellid, descent)
    WHERE descent <> 'Undefined'
), counts AS (
    SELECT held_out AS fold, allele, descent AS candidate, count(*) AS own
    FROM (SELECT *, unnest(range(1, 11)) AS held_out FROM slots) AS repeated
    WHERE repeated.fold <> held_out
    GROUP BY held_out, allele, descent
), scores AS (
    SELECT cellid, descent, candidate, coalesce(product(coalesce(own, 0) / total), 1) AS score
    FROM (SELECT *, unnest((SELECT list(DISTINCT descent) FROM slots)) AS candidate FROM slots)
    LEFT JOIN (SELECT fold, allele, sum(own) AS total FROM counts GROUP BY ALL) USING (fold, allele)
    LEFT JOIN counts USING (fold, allele, candidate)
    GROUP BY cellid, descent, candidate
    QUALIFY score * (1 + 1e-12) >= max(score) OVER (PARTITION BY cellid)
)
SELECT descent, predicted_descent, count(*) AS n,
    100 * n / sum(n) OVER (PARTITION BY descent) AS percentage
FROM (SELECT cellid, descent, min(candidate) AS predicted_descent FROM scores GROUP BY ALL)
GROUP BY descent, predicted_descent
