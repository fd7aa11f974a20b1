SELECT allele, coalesce(old.n, 0) AS n_before, count(descent) AS n,
    avg((descent = 'European')::INT) AS p_european, avg((descent = 'Asian')::INT) AS p_asian
FROM (SELECT * FROM refreshed_slots WHERE descent IN ('Asian', 'European'))
FULL JOIN cohort_shares AS old USING (allele)
GROUP BY allele, old.n
