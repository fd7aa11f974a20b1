SELECT cellid, is_test, label, rank,
    (allele IN (hla_a_1, hla_a_2, hla_b_1, hla_b_2, hla_c_1, hla_c_2))::INT AS flag
FROM (
    SELECT *,
        unnest((SELECT list({rank: rank, allele: allele}) FROM top_vocabulary), max_depth := 2)
    FROM filter_cohort
    JOIN stratified_split USING (cellid, descent)
    SEMI JOIN semi_join_vocabulary USING (cellid)
)
