SELECT cellid, is_test, descent,
    coalesce(product(p_european), 1) AS score_european,
    coalesce(product(p_asian), 1) AS score_asian,
    if(score_european > score_asian * (1 + 1e-12), 'European', 'Asian') AS predicted_descent,
    (predicted_descent = descent)::INT AS ok
FROM join_model JOIN stratified_split USING (cellid, is_test)
GROUP BY cellid, is_test, descent
