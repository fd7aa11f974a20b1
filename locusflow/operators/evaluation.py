"""Accuracy and agreement metrics for predictions.

Predictions are DataFrames with ``descent`` and ``predicted_descent`` columns. A null prediction
counts as incorrect, and a metric computed over zero samples is null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

# Metrics within this tolerance are equal, so floating-point summation order cannot break a tie.
TOLERANCE = 1e-12


def is_correct(prediction_column: str = "predicted_descent") -> Column:
    """Return whether the predicted descent matches the true descent."""
    return col(prediction_column) == col("descent")


def eval_set() -> Column:
    """Return the name of the split a sample belongs to, ``train`` or ``test``."""
    return when(col("is_test"), "test").otherwise("train").alias("eval_set")


def split_slices() -> dict[str, Column]:
    """Return the train and test slice predicates for ``count_slices``."""
    return {"train": ~col("is_test"), "test": col("is_test")}


def class_slices(classes: Sequence[str]) -> dict[str, Column]:
    """Return one slice predicate per true descent, plus ``all``, for ``count_slices``."""
    return {
        **{label: col("descent") == label for label in sorted(classes)},
        "all": lit(True),
    }


def count_slices(
    df: DataFrame,
    slice_column: str,
    slices: Mapping[str, Column],
    counters: Mapping[str, Column],
) -> DataFrame:
    """Count the rows in each slice that meet each counter's condition, in a single pass.

    Unlike ``groupBy`` groups, slices may overlap, and an empty slice still produces a row.
    """
    slice_structs = [
        struct(
            lit(label).alias(slice_column),
            *(
                count_if(in_slice & condition).alias(column)
                for column, condition in counters.items()
            ),
        )
        for label, in_slice in slices.items()
    ]
    return df.agg(array(*slice_structs).alias("slices")).select(inline("slices"))


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add ``accuracy``, computed from the ``n`` and ``correct`` count columns."""
    return counts.withColumn("accuracy", try_divide("correct", "n"))


def accuracy_by(predictions: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Compute ``n``, ``correct`` and ``accuracy`` for each non-empty group."""
    counts = predictions.groupBy(*group_columns).agg(
        count("*").alias("n"), count_if(is_correct()).alias("correct")
    )
    return with_accuracy(counts)


def accuracy_by_set(predictions: DataFrame) -> DataFrame:
    """Compute ``n``, ``correct`` and ``accuracy`` for the train and test sets."""
    counters = {"n": lit(True), "correct": is_correct()}
    return with_accuracy(
        count_slices(predictions, "eval_set", split_slices(), counters)
    )


def summarise_folds(fold_accuracies: DataFrame, target_accuracy: float) -> DataFrame:
    """Return one row with the unweighted mean fold accuracy and whether it meets the target."""
    mean = avg("accuracy")
    return fold_accuracies.agg(
        count("*").cast("int").alias("folds"),
        mean.alias("mean_accuracy"),
        bround(F.round(mean, 12), 2).alias("rounded_accuracy"),
        coalesce(mean >= target_accuracy - TOLERANCE, lit(False)).alias("goal_met"),
    )


def agreement(
    patterns: DataFrame, predicts_positive: Column, *group_columns: str
) -> DataFrame:
    """Compute ``n``, accuracy and Cohen's kappa per group from class counts ``n0`` and ``n1``.

    Kappa is null when the expected chance agreement is 1.
    """
    n0, n1 = col("n0"), col("n1")
    n = F.sum(n0 + n1)
    accuracy = try_divide(F.sum(when(col("_one"), n1).otherwise(n0)), n)
    actual_rate = try_divide(F.sum(n1), n)
    predicted_rate = try_divide(F.sum(when(col("_one"), n0 + n1).otherwise(0)), n)
    chance_agreement = actual_rate * predicted_rate + (1 - actual_rate) * (
        1 - predicted_rate
    )
    kappa = try_divide(accuracy - chance_agreement, 1 - chance_agreement)
    grouped = patterns.withColumn("_one", predicts_positive).groupBy(*group_columns)
    return grouped.agg(n.alias("n"), accuracy.alias("accuracy"), kappa.alias("kappa"))


def mark_best(
    curve: DataFrame, parameter: str, metric: str, prefer: Callable[[Column], Column]
) -> DataFrame:
    """Add ``is_best`` to a tuning curve with one row per value of a small parameter grid.

    The aggregate ``prefer`` (``F.min`` or ``F.max``) breaks ties between the parameter values with
    the highest metric. If the metric is null in every row, all values are tied.
    """
    global_window = Window.partitionBy()
    best_score = F.max(metric).over(global_window)
    candidate = when(
        best_score.isNull() | (col(metric) >= best_score - TOLERANCE), col(parameter)
    )
    is_best = col(parameter) == prefer(col("_contender")).over(global_window)
    candidates_df = curve.withColumn("_contender", candidate)
    return candidates_df.select(*curve.columns, is_best.alias("is_best"))
