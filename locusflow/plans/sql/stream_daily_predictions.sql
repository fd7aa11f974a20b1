SELECT typing_day, count(*) AS n,
    count(*) FILTER (predicted_descent = 'Asian') AS n_asian,
    count(*) FILTER (predicted_descent = 'European') AS n_european,
    count(*) FILTER (predicted_descent IS NULL) AS n_incomplete
FROM (
    SELECT DISTINCT typing_id,
        make_timestamp(epoch_us(coalesce(typed_at, received_at)))::DATE AS typing_day
    FROM new_typings
)
JOIN stream_score_typings USING (typing_id)
GROUP BY typing_day
