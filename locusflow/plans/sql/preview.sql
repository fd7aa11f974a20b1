SELECT * FROM clean_cells ORDER BY cellid LIMIT 6
