SELECT listing_id, request, entry ->> '$.cellid' AS cellid
FROM (
    SELECT *, unnest(json_extract(page, '$.data[*]')) AS entry
    FROM page_documents
    WHERE error IS NULL
)
WHERE json_type(entry, '$.cellid') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
