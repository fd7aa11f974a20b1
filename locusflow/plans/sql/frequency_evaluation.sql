SELECT eval_set, count(ok) AS n, count(*) FILTER (ok = 1) AS correct,
    correct / nullif(n, 0) AS accuracy
FROM eval_sets LEFT JOIN frequency_predict USING (is_test)
GROUP BY eval_set
