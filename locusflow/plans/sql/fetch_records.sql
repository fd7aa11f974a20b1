SELECT cellid, coalesce(tries, 0) AS attempts, fetch_id,
    CASE WHEN tries IS NULL THEN 'not_fetched' WHEN fetch_id IS NULL THEN 'failed' END AS error,
    ancestry, COLUMNS('hla_.*')
FROM index_ids
LEFT JOIN (SELECT cellid, count(*) AS tries FROM flatten_records GROUP BY cellid) USING (cellid)
LEFT JOIN stream_raw_table USING (cellid)
