WITH numbered AS (
    SELECT *, unnest(range(1, 26)) AS resample
    FROM (
        SELECT cellid, row_number() OVER (ORDER BY cellid) - 1 AS number, count(*) OVER () AS n
        FROM (SELECT DISTINCT cellid FROM semi_join_vocabulary WHERE NOT is_test)
    )
), picks AS (
    SELECT resample, count(*) AS times,
        ('0x' || left(md5(format('1:boot:{}:{}', resample, number + 1)), 15))::BIGINT % n AS picked
    FROM numbered
    GROUP BY resample, picked
)
SELECT cellid, list(coalesce(times, 0)::INT ORDER BY numbered.resample) AS draws,
    count(*) FILTER (times IS NULL)::INT AS undrawn
FROM numbered LEFT JOIN picks ON picks.resample = numbered.resample AND picked = number
GROUP BY cellid
