SELECT allele, count(*) AS n,
    count(*) FILTER (descent = 'European') / n AS p_european,
    count(*) FILTER (descent = 'Asian') / n AS p_asian
FROM unpivot_alleles
GROUP BY allele
