WITH scored AS (
    SELECT step, step / 1000 AS r, fold, descent,
        product(if(p_asian IS NULL, 1, least(greatest(p_european, step / 1000), 1 - step / 1000)))
            AS european,
        product(if(p_asian IS NULL, 1, least(greatest(p_asian, step / 1000), 1 - step / 1000)))
            AS asian
    FROM (SELECT *, unnest(range(51))::INT AS step FROM out_of_fold_shares)
    GROUP BY step, fold, cellid, descent
), folds AS (
    SELECT step, r, count(*) AS n,
        count(*) FILTER (descent = if(european > asian * (1 + 1e-12), 'European', 'Asian')) AS ok
    FROM scored
    GROUP BY step, r, fold
), curve AS (
    SELECT step, r AS min_ratio, sum(ok)::BIGINT AS correct, avg(ok / n) AS mean_accuracy
    FROM folds
    GROUP BY ALL
)
SELECT *, step = (
    SELECT min(step) FROM curve
    WHERE mean_accuracy >= (SELECT max(mean_accuracy) FROM curve) - 1e-12
) AS is_best
FROM curve
