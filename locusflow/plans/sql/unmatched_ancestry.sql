SELECT labelled.ancestry, count(*) AS n, count(complete.cellid) AS n_complete,
    row_number() OVER (ORDER BY n_complete DESC, labelled.ancestry) AS rank
FROM map_descent AS labelled
LEFT JOIN complete_cases AS complete ON complete.cellid = labelled.cellid
WHERE descent IS NULL AND labelled.ancestry IS NOT NULL
GROUP BY labelled.ancestry
