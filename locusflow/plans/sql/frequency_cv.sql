SELECT fold, 'Frequency model' AS method, count(*) AS n,
    count(*) FILTER (predicted_descent = descent) AS correct, correct / n AS accuracy
FROM frequency_cv_predictions
GROUP BY fold
