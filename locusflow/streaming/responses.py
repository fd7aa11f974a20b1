"""Streaming queries over the record request log, for tracking a download in progress.

Each query needs its own ``outputs`` directory. It stores its checkpoint there and resumes from
that checkpoint when restarted with the same directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, inline, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from locusflow.functions.times import utc_hour
from locusflow.models.incremental import IncrementalModel
from locusflow.operators.merging import latest_per_key
from locusflow.sources.responses import (
    RESPONSE_ORDER,
    flatten_responses,
    unusable_responses,
    usable_records,
)
from locusflow.sources.saved import Outputs
from locusflow.streaming.batches import (
    add_to_totals,
    deduplicate_stream,
    stream_latest_per_key,
    start_foreach_batch,
)


def current_records(outputs: Outputs) -> DataFrame:
    """Return the latest record per sample from the table maintained by ``start_raw_table``."""
    records_table = outputs.table("records")
    if len(records_table.versions()) == 1:
        return records_table.read()
    return latest_per_key(records_table.read(), ["cellid"], RESPONSE_ORDER)


def start_raw_table(
    responses_df: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Upsert usable responses into ``records`` and append the rest to ``unusable_responses``.

    Each batch appends one row per new or updated sample without reading either table. That row
    supersedes the sample's rows from earlier batches. Failed attempts are recorded once, even if
    they are redelivered.
    """
    records_table = outputs.table("records")
    quarantine_table = outputs.table("unusable_responses")

    def write_batch(batch_df: DataFrame, version: int) -> None:
        quarantine_table.append(unusable_responses(batch_df), version)
        records_table.append(usable_records(batch_df), version)

    # Usable responses for a sample share one state key, while each failure gets its own.
    failure_id = when(isnotnull("error"), col("fetch_id"))
    keyed_df = (
        flatten_responses(responses_df)
        .drop("stored_at")
        .withColumn("failure", failure_id)
    )
    updates_df = stream_latest_per_key(keyed_df, ["cellid", "failure"], RESPONSE_ORDER)
    return start_foreach_batch(updates_df, write_batch, records_table, interval)


def start_download_progress(
    responses_df: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_progress``: attempts by outcome and samples fetched per UTC hour."""
    progress_table = outputs.table("hourly_progress")

    # Each response produces an attempt event and, if usable, a sample event. Both kinds are
    # deduplicated per hour, so they can share one state store.
    attempt_event = expr(
        "struct(coalesce(error, 'usable') AS kind, string(fetch_id) AS id)"
    )
    sample_event = expr(
        "struct(if(error IS NULL, 'sample', NULL) AS kind, cellid AS id)"
    )
    events_df = (
        flatten_responses(responses_df)
        .select(
            utc_hour("fetched_at").alias("hour_start"),
            inline(array(attempt_event, sample_event)),
        )
        .dropna(subset="kind")
    )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        kind = col("kind")
        increments_df = batch_df.groupBy("hour_start").agg(
            count_if(kind != "sample").alias("attempts"),
            count_if(kind == "usable").alias("usable"),
            count_if(kind == "http").alias("http_errors"),
            count_if(kind == "malformed").alias("malformed"),
            count_if(kind == "sample").alias("samples"),
        )
        add_to_totals(progress_table, increments_df, "hour_start", version)

    return start_foreach_batch(
        deduplicate_stream(events_df), write_batch, progress_table, interval
    )


def start_frequency_model(
    responses_df: DataFrame,
    outputs: Outputs,
    classes: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``allele_shares`` to match a model fitted on each sample's latest record.

    Each batch reads only the output of earlier batches that contain the samples it updates.
    """
    model = IncrementalModel(outputs, classes)
    records_df = usable_records(flatten_responses(responses_df))
    updates_df = stream_latest_per_key(records_df, ["cellid"], RESPONSE_ORDER)
    return start_foreach_batch(
        updates_df, model.apply_newer_versions, model.shares, interval
    )
