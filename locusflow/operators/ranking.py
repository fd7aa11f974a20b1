"""Exact row numbers and running totals that never sort a whole table or class in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    get,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from locusflow.functions.conditions import first_match
from locusflow.functions.literals import array_literal
from locusflow.storage.scratch import stage

_ROWS_PER_BLOCK = 65_536


def add_row_number(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    within: str | None = None,
) -> DataFrame:
    """Add a 1-based row number in the total order ``order_by``, restarting per ``within`` group.

    ``within`` is a non-null, low-cardinality column such as descent. A window partitioned by it
    would use one task per value. Instead, the rows are range-partitioned, sorted and staged with
    consecutive ids per partition. Only each partition's group sizes and first ids are collected,
    to compute the offsets that convert those ids into row numbers.
    """
    group_cols = [within] if within else []
    sort_cols = [*group_cols, *order_by]
    sorted_df = stage(
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    stats = sorted_df.groupBy("_range", *group_cols).agg(
        F.min("_serial").alias("_first"), count("*")
    )

    offset_by_pid = {}
    group_starts = {}
    rows_before = 0
    for pid, *group, first_id, size in sorted(
        stats.collect(), key=lambda row: row["_first"]
    ):
        offset_by_pid.setdefault(pid, rows_before - first_id)
        group_starts.setdefault(tuple(group), rows_before)
        rows_before += size

    offsets = [
        offset_by_pid.get(pid, 0) for pid in range(max(offset_by_pid, default=0) + 1)
    ]
    row_number = col("_serial") + get(array_literal(offsets, "long"), "_range") + 1
    if within:
        starts = (
            (col(within) == value, start) for (value,), start in group_starts.items()
        )
        row_number -= first_match(starts)
    return sorted_df.withColumn(name, row_number).drop("_range", "_serial")


def top_n_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    within: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` rows, per ``within`` group if given, with a 1-based ``rank``.

    Each task emits only its local top rows, so the input to the window is bounded.
    """
    if within is None:
        rank = F.row_number().over(Window.orderBy(*order_by))
        return rows.orderBy(*order_by).limit(limit).withColumn("rank", rank)
    rank = F.row_number().over(Window.partitionBy(within).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)


def suffix_sums(
    df: DataFrame, row_number_col: str, columns: Sequence[str]
) -> DataFrame:
    """Replace each of ``columns`` with its sum over the rows with a greater ``row_number_col``.

    Sums are computed within blocks of consecutive row numbers, then across the block totals.
    """

    def running_sums(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: zeroifnull(F.sum(name).over(frame)) for name in columns}

    blocks_df = stage(
        df.withColumn("_block", floor(col(row_number_col) / _ROWS_PER_BLOCK))
    )
    block_offsets = (
        blocks_df.groupBy("_block")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .withColumns(running_sums(Window.orderBy(desc("_block"))))
        .select("_block", struct(*columns).alias("_later"))
    )
    return (
        blocks_df.withColumns(
            running_sums(Window.partitionBy("_block").orderBy(desc(row_number_col)))
        )
        .join(block_offsets, "_block")
        .withColumns({name: col(name) + col(f"_later.{name}") for name in columns})
        .drop("_block", "_later")
    )
