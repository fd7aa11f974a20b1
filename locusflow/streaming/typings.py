"""Streaming queries that score laboratory typings with a saved relative-frequency model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from locusflow.functions.times import utc_date
from locusflow.models.frequency import FrequencyClassifier
from locusflow.operators.cleaning import mark_complete
from locusflow.schema import SLOTS, class_column
from locusflow.sources.saved import Outputs
from locusflow.streaming.batches import (
    add_to_totals,
    deduplicate_stream,
    start_foreach_batch,
)


def _deduplicate_typings(typings_df: DataFrame, *extra_columns: str) -> DataFrame:
    return deduplicate_stream(
        mark_complete(typings_df).select(
            "typing_id", *extra_columns, "is_complete", *SLOTS
        )
    )


def _score(
    batch_df: DataFrame, classifier: FrequencyClassifier, model_df: DataFrame
) -> DataFrame:
    """Score complete typings, leaving the scores and prediction null for incomplete ones."""
    output_columns = [*classifier.score_columns, "predicted_descent"]
    scored_df = classifier.predict(batch_df, model_df)
    return scored_df.withColumns(
        {name: when(col("is_complete"), col(name)) for name in output_columns}
    )


def start_scoring(
    typings_df: DataFrame,
    classifier: FrequencyClassifier,
    model_df: DataFrame,
    outputs: Outputs,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one row per typing to ``predictions``, even with late or duplicate deliveries."""
    predictions_table = outputs.table("predictions")
    columns = [
        "typing_id",
        "subject_id",
        *classifier.score_columns,
        "predicted_descent",
    ]

    def write_batch(batch_df: DataFrame, version: int) -> None:
        predictions_table.append(
            _score(batch_df, classifier, model_df).select(columns), version
        )

    deduplicated_df = _deduplicate_typings(typings_df, "subject_id")
    return start_foreach_batch(
        deduplicated_df, write_batch, predictions_table, interval
    )


def start_daily_counts(
    typings_df: DataFrame,
    classifier: FrequencyClassifier,
    model_df: DataFrame,
    outputs: Outputs,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_predictions``: typing counts by UTC day and outcome, including late data."""
    daily_table = outputs.table("daily_predictions")

    def write_batch(batch_df: DataFrame, version: int) -> None:
        class_counts = (
            count_if(col("predicted_descent") == label).alias(class_column("n", label))
            for label in sorted(classifier.classes)
        )
        incomplete_count = count_if(~col("is_complete")).alias("n_incomplete")
        by_day = _score(batch_df, classifier, model_df).groupBy("typing_day")
        increments_df = by_day.agg(
            count("*").alias("n"), *class_counts, incomplete_count
        )
        add_to_totals(daily_table, increments_df, "typing_day", version)

    dated_df = typings_df.withColumn(
        "typing_day", utc_date(coalesce("typed_at", "received_at"))
    )
    deduplicated_df = _deduplicate_typings(dated_df, "typing_day")
    return start_foreach_batch(deduplicated_df, write_batch, daily_table, interval)
