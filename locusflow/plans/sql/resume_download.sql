SELECT DISTINCT cellid, 'kept' AS status, ancestry, COLUMNS('hla_.*') FROM raw_cells
UNION ALL
SELECT cellid, if(error IS NULL, 'added', 'pending'), ancestry, COLUMNS('hla_.*')
FROM fetch_records ANTI JOIN raw_cells USING (cellid)
