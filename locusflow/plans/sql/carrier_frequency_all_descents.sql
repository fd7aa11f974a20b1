SELECT descent, allele, count(DISTINCT cellid) AS carriers, count(*) AS occurrences,
    n AS class_size, 100 * carriers / n AS percentage
FROM typed_slots JOIN descent_distribution USING (descent)
GROUP BY descent, allele, n
