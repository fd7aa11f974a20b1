SELECT cellid, count(n)::INT AS known_slots,
    coalesce(product(p_european), 1) AS score_european,
    coalesce(product(p_asian), 1) AS score_asian,
    if(score_european > score_asian * (1 + 1e-12), 'European', 'Asian') AS predicted_descent
FROM typed_slots LEFT JOIN cohort_shares USING (allele)
WHERE descent IS NULL OR descent = 'Undefined'
GROUP BY cellid
