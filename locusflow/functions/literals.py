"""Helpers for building literal columns and small local DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal of numbers or single-line strings.

    The values are sent to the JVM as one string, which the optimizer constant-folds into an array.
    ``F.lit`` would make several JVM calls per element, which takes seconds for a set of models.
    """
    lines = [str(value) for value in values]
    elements = split(lit("\n".join(lines)), "\n") if lines else array()
    return elements.cast(f"array<{element_type}>")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as tree nodes, without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
