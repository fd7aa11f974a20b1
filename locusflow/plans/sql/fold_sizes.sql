SELECT fold, count(*) AS n,
    count(*) FILTER (descent = 'Asian') AS n_asian,
    count(*) FILTER (descent = 'European') AS n_european
FROM stratified_folds
GROUP BY fold
