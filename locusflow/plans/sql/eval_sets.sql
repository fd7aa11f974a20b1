SELECT * FROM (VALUES ('train', false), ('test', true)) AS sides(eval_set, is_test)
