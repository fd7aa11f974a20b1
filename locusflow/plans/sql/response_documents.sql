SELECT fetch_id, cellid, fetched_at, record,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http'
        WHEN json_type(record, '$.cellid') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            AND (record ->> '$.cellid') = cellid THEN NULL
        ELSE 'malformed'
    END AS error
FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS record FROM cell_responses)
