SELECT allele, count(DISTINCT cellid) AS n,
    100 * n / (SELECT count(*) FROM stratified_split WHERE NOT is_test) AS percentage,
    row_number() OVER (ORDER BY n DESC, allele)::INT AS rank
FROM split_slots
WHERE NOT is_test
GROUP BY allele
