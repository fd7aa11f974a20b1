"""Deduplication and upsert operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when

from locusflow.operators.joins import (
    BLOOM_FILTER_CAPACITY,
    fits_broadcast,
    split_by_bloom_filter,
)
from locusflow.schema import RAW_VALUES
from locusflow.storage.scratch import stage


def deduplicate_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicate rows from a materialized table in which most ``key`` values are unique.

    A row with a unique key cannot be a duplicate, so keys are counted first and full rows are
    shuffled only if their key may repeat. A bounded-size Bloom filter selects those rows, since the
    repeated keys may be too many to broadcast. If they also exceed the filter's capacity, all rows
    are shuffled.
    """
    duplicate_keys = stage(df.groupBy(key).count().filter(col("count") > 1).select(key))
    if duplicate_keys.count() > BLOOM_FILTER_CAPACITY:
        return df.distinct()
    candidates_df, unique_df = split_by_bloom_filter(df, duplicate_keys)
    return unique_df.unionByName(candidates_df.distinct())


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_by`` with nulls first.

    Uses an aggregate rather than a window function, so hot keys are reduced by map-side partial
    aggregation before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_columns)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def upsert_raw_rows(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert staged raw rows by ``cellid``, which must be unique in both tables.

    A source row overwrites all seven value columns, including with nulls. ``action`` is
    ``inserted``, ``updated``, ``unchanged`` (identical source row) or ``kept`` (no source row).
    If the source IDs are small enough to broadcast, unmatched target rows bypass the shuffle.
    """
    source_ids = source_df.select("cellid")
    if not fits_broadcast(source_ids):
        return _join_and_classify_changes(target_df, source_df)
    matched_df, unmatched_df = (
        target_df.join(broadcast(source_ids), "cellid", how) for how in ("semi", "anti")
    )
    return _join_and_classify_changes(matched_df, source_df).unionByName(
        unmatched_df.withColumn("action", lit("kept"))
    )


def _join_and_classify_changes(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    joined_df = target_df.select("cellid", struct(*RAW_VALUES).alias("old")).join(
        source_df.select("cellid", struct(*RAW_VALUES).alias("new")), "cellid", "full"
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged_df = joined_df.select(
        "cellid", action.alias("action"), coalesce(new, old).alias("values")
    )
    return merged_df.select("cellid", "action", "values.*")
