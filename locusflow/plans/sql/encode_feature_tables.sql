SELECT eval_set, rank, feature_name,
    count(*) FILTER (flag = 1) AS ones,
    count(*) FILTER (flag = 0) AS zeros,
    count(*) FILTER (flag = 1 AND label = 1) AS asian_ones
FROM (SELECT *, unnest([false, true]) AS is_test FROM top_vocabulary)
JOIN eval_sets USING (is_test)
LEFT JOIN allele_flags USING (is_test, rank)
GROUP BY ALL
