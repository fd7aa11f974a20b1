WITH incoming AS (SELECT * EXCLUDE (fetch_id) FROM stream_raw_table)
SELECT DISTINCT cellid, 'kept' AS action, ancestry, COLUMNS('hla_.*')
FROM raw_cells ANTI JOIN incoming USING (cellid)
UNION ALL
SELECT cellid,
    CASE
        WHEN cellid NOT IN (SELECT cellid FROM raw_cells) THEN 'inserted'
        WHEN cellid IN (SELECT cellid FROM (FROM incoming INTERSECT FROM raw_cells))
            THEN 'unchanged'
        ELSE 'updated'
    END,
    ancestry, COLUMNS('hla_.*')
FROM incoming
