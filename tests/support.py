"""Helpers for building small inputs and comparing results."""

import hashlib
import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from locusflow.operators.joins import BROADCAST_LIMIT_OPTION
from locusflow.plans import sql
from locusflow.sources.saved import Result, SavedTable
from locusflow.sources.tables import TABLES

# Force small inputs onto the large-data code paths: no broadcasts and multiple partitions.
LARGE_DATA_OPTIONS = {
    BROADCAST_LIMIT_OPTION: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
statements = cache(sql.statements)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after 2024-03-01 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def md5_prefix_hash(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:15], 16)


def add_file(
    data_dir: Path, table: str, rows: Iterable[Sequence[object]] | pa.Table
) -> None:
    """Add one Parquet file to an input table."""
    if not isinstance(rows, pa.Table):
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        rows = pa.Table.from_pylist(records, schema)
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{uuid4().hex}.parquet")


def run_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statements()[name]))


def sorted_tuples(
    result: DataFrame | pa.Table | Iterable[Sequence[object]],
) -> list[tuple]:
    """Return the rows as sorted tuples, comparing floats last so noise does not reorder them."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        reprs = [
            repr(v.timestamp() if isinstance(v, datetime) else v) for v in non_floats
        ]
        return reprs, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that two results contain the same rows, including duplicates, in any order.

    Floats are compared with a relative tolerance, so zero must match exactly.
    """
    actual = sorted_tuples(actual)
    expected = sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_checks_concurrently(request, check: Callable[[str], None]) -> dict[str, Future]:
    """Run ``check`` in a thread pool for the ``name`` parameter of each selected test in a class.

    Small Spark jobs are dominated by query planning, so overlapping them saves most of the runtime.
    """
    tests = [item for item in request.session.items if item.cls is request.cls]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(check, name)
            for name in (t.callspec.params["name"] for t in tests)
        }


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]):
    """Override Spark session config for the duration of a block."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total shuffle records written by its final plan."""

    def count_records_written(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def only_scalable_plans(spark: SparkSession):
    """Fail collects and Parquet writes that plan a cross join, nested loop join or Python UDF."""

    def patch_action(cls, method_name, get_df=lambda df: df):
        action = getattr(cls, method_name)

        def checked_action(self, *args):
            plan = get_executed_plan(get_df(self))
            assert not re.search(
                "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan
            )
            return action(self, *args)

        return patch.object(cls, method_name, checked_action)

    df_class = type(spark.range(0))
    write_patch = patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    with write_patch, patch_action(df_class, "collect"), patch_action(
        df_class, "toArrow"
    ):
        yield


@contextmanager
def stopping_at(table_name: str):
    """Inject and expect a failure after a table's files are written but before they are committed."""
    original_commit = SavedTable._commit
    original_swap = Result._swap

    def swap_or_fail(result, token):
        if Path(result.path).name == table_name:
            raise InterruptedError("stopped for the test")
        original_swap(result, token)

    def commit_or_fail(table, *args):
        existing_markers = set(Path(table.path).glob("*/_SUCCESS"))
        commit_result = original_commit(table, *args)
        if Path(table.path).name == table_name:
            [marker] = set(Path(table.path).glob("*/_SUCCESS")) - existing_markers
            marker.unlink()
            raise InterruptedError("stopped for the test")
        return commit_result

    with (
        patch.object(SavedTable, "_commit", commit_or_fail),
        patch.object(Result, "_swap", swap_or_fail),
        pytest.raises(Exception, match="stopped for the test"),
    ):
        yield
