WITH weighted AS (
    SELECT *, unnest(['once', 'twice']) AS weighting, unnest([1, copies]) AS weight
    FROM distinct_carriers JOIN stratified_folds USING (cellid, descent)
), models AS (
    SELECT weighting, held_out AS fold, allele,
        sum(if(descent = 'European', weight, 0)) / sum(weight) AS p_european,
        sum(if(descent = 'Asian', weight, 0)) / sum(weight) AS p_asian
    FROM (SELECT *, unnest(range(1, 11)) AS held_out FROM weighted) AS repeated
    WHERE repeated.fold <> held_out
    GROUP BY weighting, held_out, allele
), outcomes AS (
    SELECT weighting, fold, max(copies) = 2 AS homozygous,
        (descent = 'European') = (
            coalesce(product(p_european ^ weight), 1)
            > coalesce(product(p_asian ^ weight), 1) * (1 + 1e-12)
        ) AS ok
    FROM weighted LEFT JOIN models USING (weighting, fold, allele)
    GROUP BY weighting, fold, cellid, descent
), folds AS (
    SELECT weighting, avg(ok::INT) AS accuracy FROM outcomes GROUP BY weighting, fold
)
SELECT weighting, mean_accuracy, count(*) FILTER (ok) AS correct,
    count(*) FILTER (homozygous) AS n_homozygous,
    count(*) FILTER (homozygous AND ok) AS correct_homozygous
FROM outcomes
JOIN (SELECT weighting, avg(accuracy) AS mean_accuracy FROM folds GROUP BY ALL) USING (weighting)
GROUP BY ALL
