SELECT eval_set, descent, allele, count(DISTINCT cellid) AS n, sizes.n AS class_size,
    100 * count(DISTINCT cellid) / sizes.n AS percentage
FROM split_slots JOIN eval_sets USING (is_test) JOIN class_sizes AS sizes USING (eval_set, descent)
GROUP BY eval_set, descent, allele, sizes.n
