"""Persistence for fitted models: a directory of Parquet tables plus a single metadata row."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from locusflow.functions.literals import create_local_dataframe


def save_model(
    spark: SparkSession,
    path: str,
    metadata: Mapping[str, object],
    tables: Mapping[str, DataFrame],
) -> None:
    """Save a model to a new path. ``metadata`` is written last, so a partial save cannot be loaded."""
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}")
    row = json.dumps(metadata), list(tables)
    create_local_dataframe(
        spark, [row], "parts string, tables array<string>"
    ).write.parquet(f"{path}/model")


def load_model(spark: SparkSession, path: str) -> dict:
    """Load the metadata and tables written by ``save_model`` into one dict, keyed by name."""
    metadata_json, table_names = spark.read.parquet(f"{path}/model").first()
    return json.loads(metadata_json) | {
        name: spark.read.parquet(f"{path}/{name}") for name in table_names
    }
