"""Streaming jobs that process all available input, then stop and return their output table.

A rerun with the same ``output_dir`` processes only new files. For a long-running query, call the
functions in ``locusflow.streaming`` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from locusflow.models.frequency import FrequencyClassifier
from locusflow.plans.study import Study
from locusflow.schema import RAW_VALUES
from locusflow.settings import DEFAULTS, Settings
from locusflow.sources.saved import Outputs
from locusflow.sources.tables import stream_table
from locusflow.streaming import responses, typings


def _load_or_fit_model(
    outputs: Outputs, data_dir: str, settings: Settings
) -> DataFrame:
    """Fit the model on the first run and reuse it, so scoring is consistent across restarts."""

    def fit() -> DataFrame:
        study = Study.load(outputs.spark, data_dir, settings)
        return study.frequency.fit(study.cohort)

    return outputs.table("allele_shares").build_once(fit)


def stream_raw_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each sample's latest record into a saved table, handling out-of-order responses."""
    outputs = Outputs(spark, output_dir)
    stream = stream_table(spark, data_dir, "cell_responses")
    responses.start_raw_table(stream, outputs).awaitTermination()
    return responses.current_records(outputs).select("cellid", "fetch_id", *RAW_VALUES)


def stream_download_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count download attempts, failures and fetched samples per hour."""
    outputs = Outputs(spark, output_dir)
    stream = stream_table(spark, data_dir, "cell_responses")
    responses.start_download_progress(stream, outputs).awaitTermination()
    return outputs.read("hourly_progress")


def stream_frequency_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update the saved relative-frequency model from new and revised records."""
    outputs = Outputs(spark, output_dir)
    stream = stream_table(spark, data_dir, "cell_responses")
    responses.start_frequency_model(
        stream, outputs, settings.classes
    ).awaitTermination()
    share_cols = FrequencyClassifier(settings.classes).share_columns
    return outputs.read("allele_shares").select("allele", "n", *share_cols)


def stream_score_typings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the descent of each incoming laboratory typing exactly once."""
    outputs = Outputs(spark, output_dir)
    stream = stream_table(spark, data_dir, "new_typings")
    classifier = FrequencyClassifier(settings.classes)
    model = _load_or_fit_model(outputs, data_dir, settings)
    typings.start_scoring(stream, classifier, model, outputs).awaitTermination()
    return outputs.read("predictions")


def stream_daily_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute daily counts of incoming typings per predicted class, and of unscored typings."""
    outputs = Outputs(spark, output_dir)
    stream = stream_table(spark, data_dir, "new_typings")
    classifier = FrequencyClassifier(settings.classes)
    model = _load_or_fit_model(outputs, data_dir, settings)
    typings.start_daily_counts(stream, classifier, model, outputs).awaitTermination()
    return outputs.read("daily_predictions")
