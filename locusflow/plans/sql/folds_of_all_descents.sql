SELECT cellid, descent, ((row_number() OVER hash_order - 1) % 10 + 1)::INT AS fold
FROM clean_cells
WINDOW hash_order AS (PARTITION BY descent ORDER BY left(md5('1:fold:' || cellid), 15), cellid)
