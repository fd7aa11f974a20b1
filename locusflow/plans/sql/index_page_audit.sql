SELECT listing_id, request, error,
    if(error IS NULL, json_array_length(page, '$.data'), NULL)::INT AS entries,
    if(error IS NULL, coalesce(ids, 0), NULL)::INT AS ids,
    if(error IS NULL, page ->> '$.meta.next', NULL) AS next_request
FROM page_documents
LEFT JOIN (
    SELECT listing_id, request, count(DISTINCT cellid) AS ids FROM page_entries GROUP BY ALL
) USING (listing_id, request)
