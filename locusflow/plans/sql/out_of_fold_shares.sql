WITH slots AS (
    SELECT * FROM unpivot_alleles JOIN stratified_folds USING (cellid, descent)
), models AS (
    SELECT held_out AS fold, allele,
        count(*) FILTER (descent = 'European') / count(*) AS p_european,
        count(*) FILTER (descent = 'Asian') / count(*) AS p_asian
    FROM (SELECT *, unnest(range(1, 11)) AS held_out FROM slots) AS repeated
    WHERE repeated.fold <> held_out
    GROUP BY held_out, allele
)
SELECT slots.*, p_european, p_asian FROM slots LEFT JOIN models USING (fold, allele)
