SELECT cellid, ancestry, descent
FROM (SELECT DISTINCT cellid, ancestry FROM raw_cells)
LEFT JOIN descent_labels ON starts_with(ancestry, descent)
