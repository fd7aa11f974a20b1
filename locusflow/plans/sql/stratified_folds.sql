SELECT * FROM folds_of_all_descents WHERE descent IN ('Asian', 'European')
