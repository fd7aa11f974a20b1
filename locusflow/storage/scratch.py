"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Each application works in a new subfolder of its own, which is removed when the application ends.
"""

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from locusflow.storage.filesystem import create_temp_folder, remove_temp_folder

Materializer = Callable[[DataFrame], DataFrame]
"""Writes a DataFrame to temporary storage and returns a DataFrame that reads it back."""

_LOW_FOOTPRINT_OPTIONS = {
    # Delete shuffle files as soon as each query ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is copied several times in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}
_BUCKET_OPTIONS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# A task falls back to sort-based aggregation once it is collecting lists for this many groups.
AGG_FALLBACK_THRESHOLD_OPTION = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)
_RESAMPLING_OPTIONS = {
    AGG_FALLBACK_THRESHOLD_OPTION: "4096",
    # One column per resample generates methods too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_scratch_folders: dict[str, str] = {}
_options_lock = Lock()
_option_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_options: dict[tuple[SparkSession, str], str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the system temp directory in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is valid until the application exits."""
    parent = shared_folder(spark)
    if parent not in _scratch_folders:
        folder = f"{parent}/locusflow-{uuid4().hex}"
        create_temp_folder(spark, folder)
        _scratch_folders[parent] = folder
    return f"{_scratch_folders[parent]}/{prefix}-{uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage and read it back.

    This truncates the lineage and tolerates executor loss. Unlike a cached DataFrame, the result
    does not need to be unpersisted, and later scans read only the columns they use.
    """
    return _write_and_read_back(df, scratch_path(df.sparkSession, "stage"))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _override_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session options.

    Contexts may be nested or overlap across threads. The last to exit restores the original values.
    """
    with _options_lock:
        for option, value in options.items():
            if not _option_ref_counts[spark, option]:
                _original_options[spark, option] = spark.conf.get(option)
                spark.conf.set(option, value)
            _option_ref_counts[spark, option] += 1
    try:
        yield
    finally:
        with _options_lock:
            for option in options:
                _option_ref_counts[spark, option] -= 1
                if not _option_ref_counts[spark, option]:
                    del _option_ref_counts[spark, option]
                    spark.conf.set(option, _original_options.pop((spark, option)))


def low_footprint_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit shuffle disk usage to the largest materialized step and reduce off-heap memory use."""
    return _override_options(spark, _LOW_FOOTPRINT_OPTIONS)


def bucketed_join_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle-free joins between tables co-partitioned on one of the join keys."""
    return _override_options(spark, _BUCKET_OPTIONS)


def resampling_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Avoid sorting when grouping draws into many buckets, and keep wide-row code JIT-compiled."""
    return _override_options(spark, _RESAMPLING_OPTIONS)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``stage`` whose tables are deleted when the context exits.

    Results needed afterwards must be collected or written with ``stage`` inside the context,
    which runs under ``low_footprint_settings``.
    """
    folder = scratch_path(spark, "workspace")
    try:
        with low_footprint_settings(spark):
            yield lambda df: _write_and_read_back(df, f"{folder}/{uuid4().hex}")
    finally:
        remove_temp_folder(spark, folder)


def _write_bucketed(
    df: DataFrame, column: str, num_buckets: int, path: str
) -> DataFrame:
    """Write ``df`` as bucketed Parquet and read it back.

    Spark keeps bucketing metadata only in the catalog, so a table is registered temporarily.
    """
    table_name = f"locusflow_{uuid4().hex}"
    df.write.bucketBy(num_buckets, column).saveAsTable(table_name, "parquet", path=path)
    try:
        return df.sparkSession.table(table_name)
    finally:
        df.sparkSession.sql(f"DROP TABLE {table_name}")


def stage_bucketed(df: DataFrame, column: str) -> DataFrame:
    """Stage ``df`` bucketed by ``column``, so later joins on it shuffle only the other side.

    The write does not shuffle either. Each task writes one file per bucket it has rows for, so each
    input partition should contain few distinct values of the column.
    """
    spark = df.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _write_bucketed(df, column, num_buckets, scratch_path(spark, "stage"))


@contextmanager
def bucketed_versions(spark: SparkSession, column: str) -> Iterator[Materializer]:
    """Like ``workspace``, for successive versions of a table, each derived from the previous one.

    The first version is repartitioned and bucketed by ``column``. Later joins whose keys include
    this column shuffle only the other side, so every version keeps the same bucketing.
    Materializing a version deletes the previous one.
    """
    folder = scratch_path(spark, "versions")
    paths = []
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def materialize(df: DataFrame) -> DataFrame:
        partitioned_df = df if paths else df.repartition(num_buckets, column)
        paths.append(f"{folder}/{uuid4().hex}")
        bucketed_df = _write_bucketed(partitioned_df, column, num_buckets, paths[-1])
        if len(paths) > 1:
            remove_temp_folder(spark, paths[-2])
        return bucketed_df

    try:
        with _override_options(spark, _LOW_FOOTPRINT_OPTIONS | _BUCKET_OPTIONS):
            yield materialize
    finally:
        remove_temp_folder(spark, folder)
