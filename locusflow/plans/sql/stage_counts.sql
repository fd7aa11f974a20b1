SELECT 'rows' AS stage, count(*) AS n FROM raw_cells
UNION ALL SELECT 'ids', count(DISTINCT cellid) FROM raw_cells
UNION ALL SELECT 'complete', count(*) FROM complete_cases
UNION ALL SELECT 'cleaned', count(*) FROM clean_cells
UNION ALL SELECT 'cohort', count(*) FROM filter_cohort
UNION ALL SELECT 'train', count(*) FROM stratified_split WHERE NOT is_test
UNION ALL SELECT 'test', count(*) FROM stratified_split WHERE is_test
UNION ALL SELECT 'train_asian', count(*) FROM stratified_split
    WHERE NOT is_test AND descent = 'Asian'
UNION ALL SELECT 'train_european', count(*) FROM stratified_split
    WHERE NOT is_test AND descent = 'European'
