SELECT cellid, descent,
    row_number() OVER (PARTITION BY descent ORDER BY left(md5('1:split:' || cellid), 15), cellid)
        <= (count(*) OVER (PARTITION BY descent) + 9) // 10 AS is_test
FROM filter_cohort
