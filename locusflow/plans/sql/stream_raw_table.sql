SELECT cellid, fetch_id, ancestry, COLUMNS('hla_.*')
FROM flatten_records JOIN (SELECT fetch_id, fetched_at FROM response_documents) USING (fetch_id)
WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY cellid ORDER BY fetched_at DESC, fetch_id DESC) = 1
