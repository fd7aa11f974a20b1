SELECT to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start,
    count(*) AS attempts,
    count(*) FILTER (error IS NULL) AS usable,
    count(*) FILTER (error = 'http') AS http_errors,
    count(*) FILTER (error = 'malformed') AS malformed,
    count(DISTINCT cellid) FILTER (error IS NULL) AS samples
FROM response_documents
GROUP BY hour_start
