"""Read input tables: Parquet files or folders named ``<table>.parquet`` in one data folder.

Two tables also accept text input: ``raw_cells`` as the file or folder ``raw_cells.csv``, and
``csv_lines`` as the folder ``csv_files`` containing the original CSV files.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from locusflow.schema import RAW_COLUMNS, SLOTS
from locusflow.sources.raw_csv import read_foreign_csv, read_lines
from locusflow.storage.filesystem import exists

TABLES = {
    "raw_cells": dict.fromkeys(RAW_COLUMNS, "string"),
    "csv_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "index_pages": {
        "listing_id": "bigint",
        "request": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
    "cell_responses": {
        "fetch_id": "bigint",
        "cellid": "string",
        "fetched_at": "timestamp",
        "stored_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "new_typings": {
        "typing_id": "bigint",
        "subject_id": "bigint",
        "typed_at": "timestamp",
        "received_at": "timestamp",
        **dict.fromkeys(SLOTS, "string"),
    },
    "holdout_ids": {"cellid": "string"},
    "descent_rules": {
        "rule_no": "bigint",
        "prefix_text": "string",
        "descent": "string",
    },
}
_TEXT_FORMATS = {
    "raw_cells": ("raw_cells.csv", read_foreign_csv),
    "csv_lines": ("csv_files", read_lines),
}


def table_schema(name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLES[name].items()
    )


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``ValueError`` listing any missing columns. Matching is case-insensitive, like Spark."""
    actual_columns = {column.lower() for column in df.columns}
    missing = [column for column in columns if column not in actual_columns]
    if missing:
        raise ValueError(f"{description} lacks the columns {', '.join(missing)}")


def _open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    if name in _TEXT_FORMATS and not exists(spark, path):
        text_name, read_text = _TEXT_FORMATS[name]
        if exists(spark, f"{data_dir}/{text_name}"):
            return read_text(spark, f"{data_dir}/{text_name}")
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and cast it to its declared schema.

    Columns are validated first, because the Parquet reader would fill a missing column with nulls
    and cleaning would then silently drop every sample.
    """
    df = _open_table(spark, data_dir, name)
    require_columns(df, TABLES[name], f"{name} in {data_dir}")
    return df.selectExpr(
        *(
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in TABLES[name].items()
        )
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    # The file source accepts a single file only through a glob; this one matches just the table.
    return (
        spark.readStream.schema(table_schema(name))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
