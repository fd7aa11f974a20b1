"""Tests that the scalable operators return exact results and spread work across partitions."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, expr, lit, row_number, spark_partition_id

from locusflow.operators import joins, ranking
from locusflow.operators.joins import (
    BROADCAST_LIMIT_OPTION,
    fits_broadcast,
    lookup_join,
)
from tests.support import assert_same_rows, session_options


def largest_partition_share(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_fits_broadcast_accounts_for_string_and_array_sizes(spark):
    with session_options(spark, {BROADCAST_LIMIT_OPTION: "10000"}):
        assert fits_broadcast(spark.range(0))
        assert fits_broadcast(spark.range(10).selectExpr("repeat('x', 10)  AS text"))
        assert not fits_broadcast(
            spark.range(10).selectExpr("repeat('x', 2000) AS text")
        )
        assert not fits_broadcast(
            spark.range(10).selectExpr("sequence(1, 200) AS numbers")
        )
        assert not fits_broadcast(spark.range(1000))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "hot_key", ["7", "-1", "NULL"], ids=["known", "unknown", "null"]
)
def test_lookup_join_avoids_hot_key_skew_when_too_large_to_broadcast(spark, hot_key):
    df = spark.range(6000).selectExpr(f"if(id % 2 = 0, {hot_key}, id) AS key", "id")
    lookup_df = spark.range(3000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup_join(df, lookup_df, ["key"])
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 0.5
    assert largest_partition_share(joined_df) < 0.25


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "limit", ["50000", "-1"], ids=["frequent keys broadcast", "none broadcast"]
)
def test_multiple_lookups_in_large_table_shuffle_input_once(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "_MAX_FREQUENT_KEYS", 100)
    key_exprs = (
        f"if(id % 2 = 0, nullif(id % 8, 0), id * {n + 1}) AS key{n}" for n in range(6)
    )
    df = expected_df = spark.range(2000).selectExpr("id", *key_exprs)
    lookup_df = spark.range(5000).selectExpr("id AS key", "id * 2 AS value")
    column_mappings = [{"key": f"key{n}", "value": f"value{n}"} for n in range(6)]
    with session_options(spark, {BROADCAST_LIMIT_OPTION: limit}):
        joined_df = lookup_join(df, lookup_df, ["key"], column_mappings)
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert sorted(shuffle_keys) == ["_row", "_row", "key", "key"]
    for n in range(6):
        expected_df = expected_df.withColumn(
            f"value{n}", expr(f"if(key{n} < 5000, key{n} * 2, NULL)")
        )
    assert_same_rows(joined_df.select(expected_df.columns), expected_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("within", [None, "kind"])
def test_add_row_number_matches_window_function_without_partition_skew(spark, within):
    df = spark.range(4000).selectExpr(
        "id", "id % 3 AS n", "if(id < 3900, 'big', 'a') AS kind"
    )
    order_by = [desc("n"), "id"]
    numbered_df = ranking.add_row_number(df, order_by, "number", within)
    window = Window.partitionBy(within or lit(0)).orderBy(*order_by)
    assert_same_rows(numbered_df, df.withColumn("number", row_number().over(window)))
    assert largest_partition_share(numbered_df) < 0.25


def test_suffix_sums_accumulate_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_ROWS_PER_BLOCK", 7)
    df = spark.range(1, 51).selectExpr(
        "id", "if(id % 4 = 0 OR id > 40, NULL, id) AS value"
    )
    expected = [(i, sum(j for j in range(i + 1, 41) if j % 4)) for i in range(1, 51)]
    assert_same_rows(ranking.suffix_sums(df, "id", ["value"]), expected)
