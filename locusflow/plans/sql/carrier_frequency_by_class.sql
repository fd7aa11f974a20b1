SELECT * EXCLUDE (eval_set),
    row_number() OVER (PARTITION BY descent ORDER BY n DESC, allele)::INT AS rank
FROM carriers_by_set_and_class
WHERE eval_set = 'train'
