SELECT typing_id, typings.subject_id, score_european, score_asian, predicted_descent
FROM (SELECT DISTINCT typing_id, subject_id FROM new_typings) AS typings
LEFT JOIN complete_typing_scores USING (typing_id)
