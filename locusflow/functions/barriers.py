"""Optimization barriers that stop Spark from re-evaluating expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns, evaluating each exactly once per row.

    With ``withColumns``, Spark inlines an expression into every downstream filter that uses it and
    defers its evaluation into the loop of a downstream ``explode``. Neither happens across a
    generator, so the values are passed through a single-row generator.
    """
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    replaced_cols = [df[name] for name in columns.keys() & df.columns]
    extended_df = df.select("*", inline(array(values)))
    return extended_df.drop(*replaced_cols) if replaced_cols else extended_df
