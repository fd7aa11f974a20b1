"""Helpers for exactly-once streaming writes to saved tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    col,
    collect_set,
    current_timestamp,
    struct,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from locusflow.sources.saved import SavedTable
from locusflow.storage.filesystem import exists

_STATE_STORE_OPTION = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_QUERY_START_LOCK = Lock()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side before the shuffle, so a
    heavily duplicated row does not cause skew. ``current_timestamp`` identifies the batch, as it is
    constant within a batch, even on replay. There is no watermark because duplicates can arrive
    arbitrarily late. The state holds every distinct row, so select only the required columns first.
    """
    state_df = (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(stream.columns)
        .agg(F.min("_batch").alias("_first"), F.max("_batch").alias("_last"))
    )
    return state_df.filter(col("_first") == col("_last")).select(stream.columns)


def stream_latest_per_key(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit the latest row for a key whenever a micro-batch contains a newer version.

    The latest row is kept in state, so duplicates and late, stale versions are dropped without
    reading a saved table. Hot keys are reduced map-side before the shuffle. Two columns are added:
    ``arrival``, the current batch's timestamp in milliseconds, and ``earlier_arrivals``, the
    timestamps of previous batches that contained the key.
    """
    value_columns = [name for name in stream.columns if name not in (*keys, *order_by)]
    # Break ties in favour of the earliest arrival, so that redelivering a row does not emit an
    # update.
    version = struct(
        *order_by, (-col("arrival")).alias("precedence"), "arrival", *value_columns
    )
    state_df = (
        stream.withColumn("arrival", unix_millis(current_timestamp()))
        .groupBy(*keys)
        .agg(F.max(version).alias("newest"), collect_set("arrival").alias("arrivals"))
    )
    earlier_arrivals = array_remove("arrivals", col("newest.arrival")).alias(
        "earlier_arrivals"
    )
    updates_df = state_df.filter(col("newest.arrival") == array_max("arrivals"))
    return updates_df.select(*keys, "newest.*", earlier_arrivals).drop("precedence")


def add_to_totals(
    table: SavedTable, increments_df: DataFrame, key: str, version: int
) -> None:
    """Add a batch's counts to a small table of running totals, such as hourly counts."""
    if table.versions():
        increments_df = increments_df.unionByName(table.read())
    totals = (F.sum(name).alias(name) for name in increments_df.columns if name != key)
    table.replace(increments_df.groupBy(key).agg(*totals), version)


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    target: SavedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, version)`` for every micro-batch.

    A replayed batch has the same version, so passing it to saved tables makes the writes
    idempotent. With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes the data available at startup and terminates.

    The checkpoint is stored under the ``target`` table, whose versions derive from its batch IDs.
    """
    checkpoint_path = f"{target.path}/_checkpoint"
    if target.versions() and not exists(target.spark, checkpoint_path):
        # Versions would restart at 1, so new batches would be skipped as replays.
        raise FileExistsError(
            f"{target.path} holds a table, but no checkpoint of a stream"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Consume the whole batch so that state is committed even if every write is skipped.
            batch_df.count()
            write_batch(batch_df, batch_id + 1)
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return writer.start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store is already configured.

    Spark's default store keeps all state on the heap. A query copies the setting when it starts.
    """
    with _QUERY_START_LOCK:
        if spark.conf.get(_STATE_STORE_OPTION, None):
            yield
            return
        spark.conf.set(_STATE_STORE_OPTION, _ROCKSDB)
        try:
            yield
        finally:
            spark.conf.unset(_STATE_STORE_OPTION)
