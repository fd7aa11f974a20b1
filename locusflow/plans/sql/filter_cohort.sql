SELECT cellid, descent, (descent = 'Asian')::INT AS label, COLUMNS('hla_.*')
FROM clean_cells
WHERE descent IN ('Asian', 'European')
