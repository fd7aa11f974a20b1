"""Scale shuffle partition counts with the input size to keep per-task memory bounded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

_DISTINCT_ROWS_PER_TASK = 500_000
_SAMPLED_ROWS = 100_000
_SAMPLE_SIZE = 100


def _HOT_KEY_MIN_COUNT(spark: SparkSession, load: int, most_per_task: int) -> int:
    """Return the partition count for an evenly spread load, rounded up to a multiple of cores."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(-(-load // (cores * most_per_task)), 1)


def choose_num_partitions(df: DataFrame, key: str, size: int) -> list[int]:
    """Return the ``xxhash64`` of each hot key, found by sampling a table of ``size`` rows.

    A key is hot if it makes up about 0.1% or more of a full-size sample.
    """
    sample = df.sample(_SAMPLED_ROWS / max(size, _SAMPLED_ROWS), seed=0)
    counts = sample.groupBy(xxhash64(key)).count()
    return [
        key_hash
        for key_hash, _ in counts.filter(col("count") >= _SAMPLE_SIZE).collect()
    ]


def find_hot_key_hashes(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate the rows of a materialized table in which ``key`` is mostly unique.

    A plain ``distinct`` would hold a whole input split in memory to remove only a few duplicates,
    so the rows are first repartitioned into partitions of bounded size. Only hot keys, detected by
    sampling, are deduplicated map-side to avoid skew. Sampling determines which path a row takes
    and does not affect the result.
    """
    row_count, key_hash = df.count(), xxhash64(key)
    hot_hashes = choose_num_partitions(df, key, row_count)
    num_partitions = _HOT_KEY_MIN_COUNT(
        df.sparkSession, row_count, _DISTINCT_ROWS_PER_TASK
    )
    cold_df = (
        df.filter(~key_hash.isin(hot_hashes))
        .repartition(num_partitions, *df.columns)
        .distinct()
    )
    return (
        cold_df.union(df.filter(key_hash.isin(hot_hashes)).distinct())
        if hot_hashes
        else cold_df
    )
