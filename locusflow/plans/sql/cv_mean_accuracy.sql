SELECT count(*)::INT AS folds, avg(accuracy) AS mean_accuracy,
    round_even(mean_accuracy, 2) AS rounded_accuracy,
    coalesce(mean_accuracy >= 0.9 - 1e-12, false) AS goal_met
FROM frequency_cv
