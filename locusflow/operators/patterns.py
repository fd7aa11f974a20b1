"""Aggregate encoded samples into the weighted patterns and moments used by the classifiers.

A *pattern* is a distinct value of ``features``. The number of patterns is bounded by the vocabulary
rather than the row count, so the cost of each pass of an iterative fit eventually stops growing
with the input, and a genotype shared by most samples collapses into a single row.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, posexplode

from locusflow.functions.barriers import compute_once
from locusflow.functions.lanes import PackedCounters
from locusflow.schema import SLOTS

deduplicate_rows = (0, 1)

_MAX_MATRIX_BYTES = 64 * 1024 * 1024
_MAX_MATRICES = 64


@dataclass(frozen=True)
class PatternCodec:
    """Bit-packs ``features`` and ``label`` into integers, which are much cheaper to shuffle.

    A single integer column is enough for a vocabulary of up to 127 alleles.
    """

    highest_rank: int = 2**31 - 1

    @property
    def _lanes(self) -> PackedCounters:
        return PackedCounters(len(SLOTS) + 1, self.highest_rank)

    @property
    def columns(self) -> list[str]:
        """The names of the packed columns."""
        return self._lanes.words("features")

    def pack(self, encoded: DataFrame) -> DataFrame:
        """Replace ``features`` and ``label``, which must not be null, with the packed columns."""
        ranks = [
            f"coalesce(get(features, {position}), 0)" for position in range(len(SLOTS))
        ]
        words = map(expr, self._lanes.pack([*ranks, "label"]))
        return encoded.withColumns(dict(zip(self.columns, words))).drop(
            "features", "label"
        )

    def unpack(self, packed: DataFrame) -> DataFrame:
        """Replace the packed columns with ``features`` and ``label``."""
        *ranks, label = (f"int({lane})" for lane in self._lanes.unpack(self.columns))
        features = expr(f"array_remove(array({', '.join(ranks)}), 0)")
        unpacked = packed.withColumns({"label": expr(label), "features": features})
        return unpacked.drop(*self.columns)


def count_patterns(encoded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the samples with each label per pattern, as ``n0`` and ``n1``."""
    counts = (
        count_if(col("label") == label).alias(f"n{label}") for label in deduplicate_rows
    )
    return encoded.groupBy(*by, "features").agg(*counts)


def count_resampled_patterns(samples: DataFrame, num_resamples: int) -> DataFrame:
    """Aggregate bootstrap ``draws`` by pattern and label into arrays with one count per resample.

    ``drawn`` holds the total number of draws, and ``undrawn`` the number of out-of-bag samples.
    """

    def sum_per_resample(template: str) -> Column:
        return expr(
            f"array({', '.join(f'sum({template.format(i)})' for i in range(num_resamples))})"
        )

    return samples.groupBy("features", "label").agg(
        sum_per_resample("draws[{}]").alias("drawn"),
        sum_per_resample("int(draws[{}] = 0)").alias("undrawn"),
    )


def out_of_bag_patterns(resampled: DataFrame) -> DataFrame:
    """Return the out-of-bag counts ``n0`` and ``n1`` of the patterns, per 1-based ``resample``."""
    return (
        resampled.select("features", "label", posexplode("undrawn").alias("index", "n"))
        .filter("n > 0")
        .selectExpr(
            "index + 1 AS resample",
            "features",
            "n * (1 - label) AS n0",
            "n * label AS n1",
        )
    )


def to_single_lane(patterns: DataFrame) -> DataFrame:
    """Wrap the counts ``n0`` and ``n1`` in single-element arrays, representing lane 0."""
    return patterns.selectExpr("features", "array(n0) AS n0", "array(n1) AS n1")


def matrix_batches(
    keys: Sequence, vocabulary_size: int, each: int = 1
) -> Iterator[Sequence]:
    """Split keys into batches small enough to collect ``each`` feature-pair matrices per key.

    This keeps the memory usage of a fit independent of its number of models or nodes.
    """
    max_keys = _MAX_MATRIX_BYTES // (8 * each * (vocabulary_size + 1) ** 2)
    batch_size = min(max(max_keys, 1), _MAX_MATRICES)
    return (
        keys[start : start + batch_size] for start in range(0, len(keys), batch_size)
    )


def gram_matrices(
    patterns: DataFrame,
    group_col: str,
    weight_cols: Sequence[str],
    vocabulary_size: int,
) -> dict[int, np.ndarray]:
    """Compute the Gram matrix X'WX per group and weight column in a single aggregation.

    X is the binary design matrix with an intercept in column 0. In ``result[group][i, j, w]``,
    entry (0, 0) sums a weight over all rows, (0, j) over the carriers of rank j, and (i, j) over
    the carriers of both ranks. A row contributes to at most 28 entries of the upper triangle. The
    result size depends only on the vocabulary and the number of groups; see ``matrix_batches``.
    """
    width = vocabulary_size + 1
    inputs = expr(
        f"struct({group_col}, array_prepend(features, 0) AS terms, {', '.join(weight_cols)})"
    )
    entries = (
        compute_once(patterns, {"inputs": inputs})
        .selectExpr("inputs.*", "explode_outer(inputs.terms) AS i")
        .selectExpr("*", "explode_outer(terms) AS j")
        .filter("i <= j")
        .groupBy(group_col, expr(f"i * {width} + j AS entry"))
        .sum(*weight_cols)
        .toArrow()
    )
    groups, group_index = np.unique(entries[group_col].to_numpy(), return_inverse=True)
    row, column = np.divmod(entries["entry"].to_numpy(), width)
    sums = np.column_stack([entries[f"sum({name})"].to_numpy() for name in weight_cols])
    matrices = np.zeros((len(groups), width, width, len(weight_cols)), sums.dtype)
    matrices[group_index, row, column] = matrices[group_index, column, row] = sums
    return dict(zip(groups.tolist(), matrices))
