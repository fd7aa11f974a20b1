WITH model AS (
    SELECT allele, avg((descent = 'European')::INT) AS p_european,
        avg((descent = 'Asian')::INT) AS p_asian
    FROM unpivot_alleles ANTI JOIN holdout_ids USING (cellid)
    GROUP BY allele
), outcomes AS (
    SELECT descent AS truth, cellid IN (SELECT cellid FROM select_holdout) AS held_out,
        (descent = 'European') = (
            coalesce(product(p_european), 1) > coalesce(product(p_asian), 1) * (1 + 1e-12)
        ) AS ok
    FROM unpivot_alleles LEFT JOIN model USING (allele)
    GROUP BY cellid, descent
)
SELECT descent, count(*) FILTER (NOT held_out) AS n_train, count(*) FILTER (held_out) AS n,
    count(*) FILTER (held_out AND ok) AS correct, correct / nullif(n, 0) AS accuracy
FROM (VALUES ('Asian'), ('European'), ('all')) AS slices(descent)
LEFT JOIN outcomes ON descent IN (truth, 'all')
GROUP BY descent
