SELECT subject_id, typing_id, score_european, score_asian, predicted_descent
FROM complete_typing_scores
WHERE subject_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subject_id ORDER BY typed_at DESC NULLS LAST, typing_id DESC
) = 1
