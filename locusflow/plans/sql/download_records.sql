WITH answers AS (
    SELECT * FROM flatten_records
    JOIN (SELECT DISTINCT fetch_id, fetched_at FROM cell_responses) USING (fetch_id)
    SEMI JOIN index_ids USING (cellid)
    UNION ALL BY NAME
    SELECT cellid, 'no_answer' AS error FROM index_ids
)
SELECT cellid, (row_number() OVER in_turn)::INT AS attempt, fetch_id, error, ancestry,
    COLUMNS('hla_.*')
FROM answers
WINDOW in_turn AS (PARTITION BY cellid ORDER BY fetched_at NULLS LAST, fetch_id)
QUALIFY sum((error IS NULL)::INT) OVER in_turn = (error IS NULL)::INT
