SELECT eval_set, descent, count(*) AS n
FROM stratified_split JOIN eval_sets USING (is_test)
GROUP BY ALL
