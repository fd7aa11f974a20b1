SELECT listing_id, request, page,
    CASE
        WHEN json_type(page) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN json_type(page, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
    END AS error
FROM (
    SELECT DISTINCT listing_id, request, if(json_valid(body), body, NULL) AS page FROM index_pages
)
