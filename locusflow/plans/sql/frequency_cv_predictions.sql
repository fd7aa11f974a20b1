SELECT cellid, fold, descent, count(p_asian)::INT AS known_slots,
    coalesce(product(p_european), 1) AS score_european,
    coalesce(product(p_asian), 1) AS score_asian,
    if(score_european > score_asian * (1 + 1e-12), 'European', 'Asian') AS predicted_descent
FROM out_of_fold_shares
GROUP BY cellid, fold, descent
