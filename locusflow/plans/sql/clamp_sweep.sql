WITH grid AS (
    SELECT *, step / 1000 AS r FROM (SELECT *, unnest(range(51))::INT AS step FROM eval_sets)
), scored AS (
    SELECT eval_set, step, r, cellid, descent,
        product(if(n IS NULL, 1, least(greatest(p_european, r), 1 - r))) AS european,
        product(if(n IS NULL, 1, least(greatest(p_asian, r), 1 - r))) AS asian
    FROM grid LEFT JOIN split_slots USING (is_test) LEFT JOIN frequency_fit USING (allele)
    GROUP BY ALL
)
SELECT eval_set, step, r AS min_ratio, count(cellid) AS n,
    count(*) FILTER (descent = if(european > asian * (1 + 1e-12), 'European', 'Asian')) AS correct,
    correct / nullif(n, 0) AS accuracy
FROM scored
GROUP BY eval_set, step, r
