SELECT cellid, count(*) AS mentions, count(DISTINCT listing_id) AS listings
FROM page_entries
GROUP BY cellid
