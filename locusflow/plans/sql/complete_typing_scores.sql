SELECT typing_id, subject_id, typed_at,
    coalesce(product(p_european), 1) AS score_european,
    coalesce(product(p_asian), 1) AS score_asian,
    if(score_european > score_asian * (1 + 1e-12), 'European', 'Asian') AS predicted_descent
FROM complete_typing_slots LEFT JOIN cohort_shares USING (allele)
GROUP BY typing_id, subject_id, typed_at
