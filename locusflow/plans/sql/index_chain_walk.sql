WITH RECURSIVE walk AS (
    SELECT DISTINCT listing_id, '?limit=1000' AS request, []::VARCHAR[] AS read FROM index_pages
    UNION ALL
    SELECT listing_id, next_request, list_append(read, request)
    FROM walk JOIN index_page_audit USING (listing_id, request)
    WHERE error IS NULL AND NOT list_contains(read, request)
), ends AS (
    SELECT * FROM walk QUALIFY len(read) = max(len(read)) OVER (PARTITION BY listing_id)
)
SELECT ends.listing_id,
    CASE
        WHEN ends.request IS NULL THEN 'complete'
        WHEN page.request IS NULL THEN 'missing'
        WHEN page.error IS NOT NULL THEN 'malformed'
        ELSE 'loop'
    END AS outcome,
    ends.request AS stop_request,
    len(read) AS pages_read,
    (
        SELECT count(DISTINCT cellid) FROM page_entries AS entry
        WHERE entry.listing_id = ends.listing_id AND list_contains(read, entry.request)
    ) AS ids,
    (
        SELECT count(*) FROM index_page_audit AS other
        WHERE other.listing_id = ends.listing_id AND other.error IS NULL
    ) - len(read) AS pages_unreached
FROM ends
LEFT JOIN index_page_audit AS page
    ON page.listing_id = ends.listing_id AND page.request = ends.request
