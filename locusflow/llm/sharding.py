"""Partition documents into equal-sized shards with similar metadata, using a k-d tree.

Each leaf is a shard. Each node is split along its widest dimension, at the byte-weighted median.
Medians are found by iterative histogram refinement: one aggregation covers all nodes of a level,
and only one row per node is collected. Only built-in Spark functions are used, so no Python runs
on executors.

Ties in the split dimension are broken by text checksum, then by a hash of the document id. A
dominant source can therefore be split at any point, while duplicate texts with identical metadata
stay in the same shard unless there are enough of them to skew the shard sizes.
"""

import json
import sys
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    crc32,
    floor,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from locusflow.functions.barriers import compute_once
from locusflow.llm.corpus import flatten_doc
from locusflow.llm.model_files import load_model, save_model
from locusflow.operators.joins import lookup_join
from locusflow.operators.ranking import add_row_number
from locusflow.storage.scratch import stage, workspace

# Each level's nodes are collected and broadcast, which takes about 50 MB at this shard count.
MAX_SHARDS = 1 << 19

_BINS = 4096
# Tolerances as fractions of the target shard size: how far a split may be from the median in
# general, and how far it may be in order to keep a group of duplicate texts together.
_PRECISION = 0.0001
_GROUP_TOLERANCE = 0.02
_KEY_PARTS = range(3)
_TEXT_KEY_COLUMNS = ["size", "text_crc32"]


@dataclass(frozen=True)
class _Split:
    """A split that moves rows of node ``shard`` with a key >= ``threshold`` to node ``right``.

    A node's id is that of its first shard, so the left child keeps its parent's id.
    """

    shard: int
    right: int
    dimension: int
    threshold: list[float]


@dataclass(frozen=True)
class _MedianSearch:
    """The key range ``low`` to ``high`` containing a node's median, at byte offset ``goal``."""

    shard: int
    right: int
    dimension: int
    low: list[float]
    high: list[float]
    goal: int


def _build_node_table(
    spark: SparkSession, nodes: Sequence[_Split | _MedianSearch], fields_ddl: str
) -> DataFrame:
    """Build a broadcast table with one row per node of a level (at most ``MAX_SHARDS / 2``)."""
    schema = f"array<struct<shard: int, right: int, dimension: int, {fields_ddl}>>"
    rows = from_json(lit(json.dumps([asdict(node) for node in nodes])), schema)
    return broadcast(spark.range(0, 1, 1, 1).select(inline(rows)))


def _point_columns(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Return the size and key columns. Numeric dimensions keep their order; others are hashed."""

    def to_coordinate(name: str) -> Column:
        if not isinstance(docs.select(name).schema[0].dataType, NumericType):
            return shiftright(xxhash64(name), 12).cast("double")
        value = col(name).cast("double")
        return when(F.abs(value) <= sys.float_info.max / 2, value).otherwise(0.0)

    text = coalesce("text", lit("")).cast("binary")
    return [
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        shiftright(xxhash64("doc_id"), 12).alias("id_hash"),
        array(*map(to_coordinate, dimensions)).alias("coordinates"),
    ]


def _find_inconsistent_duplicates(points: DataFrame) -> DataFrame:
    """Return the texts whose duplicates differ in coordinates, with their minimum coordinates."""
    min_max_aggs = F.min("coordinates").alias("shared"), F.max("coordinates").alias(
        "other"
    )
    return (
        points.groupBy(_TEXT_KEY_COLUMNS)
        .agg(*min_max_aggs)
        .filter("shared != other")
        .drop("other")
    )


def _colocate_duplicates(points: DataFrame, duplicates: DataFrame | None) -> DataFrame:
    if duplicates is None:
        return points
    joined = lookup_join(points, duplicates, _TEXT_KEY_COLUMNS)
    return joined.withColumn("coordinates", coalesce("shared", "coordinates")).drop(
        "shared"
    )


def _split_key() -> Column:
    return array(get("coordinates", "dimension"), "text_crc32", "id_hash")


def _with_root_shard(points: DataFrame) -> DataFrame:
    """Add ``shard`` = 0, preventing constant folding so that joins on it remain equi-joins."""
    return compute_once(points, {"shard": lit(0)})


def _apply_splits(points: DataFrame, splits: Sequence[_Split]) -> DataFrame:
    """Move every row one level down the tree."""
    split_table = _build_node_table(
        points.sparkSession, splits, "threshold: array<double>"
    )
    child = when(_split_key() >= col("threshold"), col("right")).otherwise(col("shard"))
    return (
        points.join(split_table, "shard", "left")
        .withColumn("shard", child)
        .select(points.columns)
    )


def _extents(values: Column, length: int) -> list[Column]:
    return [
        F.sum("size").alias("bytes"),
        array(*(F.min(values[i]) for i in range(length))).alias("least"),
        array(*(F.max(values[i]) for i in range(length))).alias("most"),
    ]


def _find_median_bins(
    points: DataFrame, searches: Sequence[_MedianSearch]
) -> list[Row]:
    """Return the bin containing each search's median, binning on the first key part that varies."""
    fields_ddl = "low: array<double>, high: array<double>, goal: long"
    candidates = points.join(
        _build_node_table(points.sparkSession, searches, fields_ddl), "shard"
    )
    key = _split_key()
    low = col("low")
    high = col("high")
    for part in _KEY_PARTS:
        candidates = candidates.filter(key[part].between(low[part], high[part]))
    scaled_key = coalesce(
        *(try_divide(key[i] - low[i], high[i] - low[i]) for i in _KEY_PARTS)
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("shard").orderBy("bin")
    ) - col("bytes")
    return (
        candidates.groupBy("shard", "goal", floor(scaled_key * _BINS).alias("bin"))
        .agg(*_extents(key, len(_KEY_PARTS)))
        .withColumn("goal", col("goal") - preceding_bytes)
        .filter("goal >= 0 AND goal < bytes")
        .collect()
    )


def _plan_level(
    points: DataFrame,
    n_dimensions: int,
    shard_counts: dict[int, int],
    root_widths: list[float],
) -> Iterator[_MedianSearch]:
    """Yield a median search for each node that spans more than one shard.

    ``shard_counts`` is updated in place to divide each node's shards between its children.
    ``root_widths`` is populated in place by the first call.
    """
    all_keys = concat("coordinates", array("text_crc32", "id_hash"))
    for node in (
        points.groupBy("shard").agg(*_extents(all_keys, n_dimensions + 2)).collect()
    ):
        if (n_shards := shard_counts[node.shard]) == 1:
            continue
        widths = [node.most[i] - node.least[i] for i in range(n_dimensions)]
        root_widths[:] = root_widths or widths
        split_dim = max(
            range(n_dimensions), key=lambda i: widths[i] and widths[i] / root_widths[i]
        )
        low, high = (
            [bound[split_dim], *bound[-2:]] for bound in (node.least, node.most)
        )
        right = node.shard + n_shards // 2
        left_bytes = node.bytes * (n_shards // 2) // n_shards
        shard_counts |= {node.shard: n_shards // 2, right: n_shards - n_shards // 2}
        yield _MedianSearch(node.shard, right, split_dim, low, high, left_bytes)


def _find_splits(
    points: DataFrame,
    searches: Sequence[_MedianSearch],
    tolerance: float,
    group_tolerance: float,
) -> Iterator[_Split]:
    pending = {search.shard: search for search in searches}
    while pending:
        for median_bin in _find_median_bins(points, list(pending.values())):
            search = pending.pop(median_bin.shard)
            error_bytes = min(median_bin.goal, median_bin.bytes - median_bin.goal)
            is_single_text = median_bin.least[:-1] == median_bin.most[:-1]
            if median_bin.least == median_bin.most or error_bytes <= (
                group_tolerance if is_single_text else tolerance
            ):
                key_after_bin = [*median_bin.most[:-1], median_bin.most[-1] + 1]
                threshold = (
                    median_bin.least
                    if error_bytes == median_bin.goal
                    else key_after_bin
                )
                yield _Split(search.shard, search.right, search.dimension, threshold)
            else:
                narrowed = replace(
                    search,
                    low=median_bin.least,
                    high=median_bin.most,
                    goal=median_bin.goal,
                )
                pending[median_bin.shard] = narrowed


@dataclass(frozen=True)
class ShardTree:
    """A fitted k-d tree and the materialized ``points`` of the documents it was fitted on.

    If fitted with ``gather_copies``, ``scattered`` holds the canonical coordinates of duplicate
    texts whose original coordinates differ. Otherwise it is None.
    """

    dimensions: Sequence[str]
    shards: int
    levels: list[list[_Split]]
    points: DataFrame
    scattered: DataFrame | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        dimensions: Sequence[str],
        target_bytes: int = 1 << 30,
        shards: int | None = None,
        gather_copies: bool = False,
    ) -> "ShardTree":
        """Fit a tree with leaves of about ``target_bytes``, or with ``shards`` equal-sized leaves.

        A document's size is the UTF-8 byte length of its text (0 if null) plus 1. A node with an
        odd number of shards is split proportionally. Widths are normalized by those of the whole
        table. Null is a distinct value in a string dimension; in a numeric dimension, null and
        non-finite values are treated as 0. Duplicate rows go to the same shard, and a shard next to
        a very large document may be empty. An empty table gives a tree with no splits, and other
        columns are ignored. Requesting more than ``MAX_SHARDS`` shards (512 TiB at the default
        size) raises ``ValueError``.

        With ``gather_copies``, duplicate texts all get their group's minimum coordinates, so they
        go to the same shard regardless of metadata. Null text is treated as empty.
        """
        if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
            raise ValueError(
                "give at least one dimension, and a positive size or count of shards"
            )
        with workspace(docs.sparkSession) as materialize:
            root_points = materialize(
                _with_root_shard(
                    docs.select("doc_id", *_point_columns(docs, dimensions))
                )
            )
            total_bytes, max_doc_bytes = root_points.agg(
                *(zeroifnull(f("size")) for f in (F.sum, F.max))
            ).first()
            shards = shards or max(-(-total_bytes // target_bytes), 1)
            if shards > MAX_SHARDS:
                raise ValueError(
                    f"{shards} shards are over {MAX_SHARDS}; make them larger"
                )
            tolerance = _PRECISION * total_bytes / shards
            group_tolerance = max(
                _GROUP_TOLERANCE * total_bytes / shards, max_doc_bytes / 2
            )

            duplicates = (
                stage(_find_inconsistent_duplicates(root_points))
                if gather_copies
                else None
            )
            points, levels, shard_counts, root_widths = (
                _colocate_duplicates(root_points, duplicates),
                [],
                {0: shards},
                [],
            )
            for _ in range((shards - 1).bit_length()):
                points = materialize(points)
                searches = list(
                    _plan_level(points, len(dimensions), shard_counts, root_widths)
                )
                levels.append(
                    list(_find_splits(points, searches, tolerance, group_tolerance))
                )
                points = _apply_splits(points, levels[-1])
            return cls(dimensions, shards, levels, stage(points), duplicates)

    def manifest(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each fitted row.

        ``slot`` is the zero-based position within the shard, ordered by id. The text is not
        re-read, and row numbering is distributed rather than done by a single task per shard.
        """
        entries = self.points.select("doc_id", "size", "text_crc32", "shard")
        numbered = add_row_number(entries, ["shard", "doc_id", "text_crc32"], "number")
        shard_offsets = stage(
            numbered.groupBy("shard").agg(F.min("number").alias("first"))
        )
        slot = (col("number") - col("first")).alias("slot")
        return lookup_join(numbered, shard_offsets, ["shard"]).select(
            *entries.columns, slot
        )

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``shard`` column. Also works for documents not seen during fitting.

        No shuffle is needed unless ``scattered`` is too large to broadcast.
        """
        doc_points = docs.select(
            struct("*").alias("doc"), *_point_columns(docs, self.dimensions)
        )
        points = _with_root_shard(_colocate_duplicates(doc_points, self.scattered))
        for splits in self.levels:
            points = _apply_splits(points, splits)
        return flatten_doc(points, {"shard": col("shard")})

    def write(self, docs: DataFrame, path: str) -> None:
        """Write the documents to a new path as Parquet, partitioned by ``shard``."""
        self.assign(docs).hint("rebalance", "shard").write.partitionBy("shard").parquet(
            path
        )

    def save(self, path: str) -> None:
        """Save the tree to a new path, so later documents can be assigned to the same shards."""
        levels = [[asdict(split) for split in splits] for splits in self.levels]
        params = {
            "dimensions": list(self.dimensions),
            "shards": self.shards,
            "levels": levels,
        }
        tables = {"points": self.points, "scattered": self.scattered}
        tables_to_save = {
            name: table for name, table in tables.items() if table is not None
        }
        save_model(self.points.sparkSession, path, params, tables_to_save)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShardTree":
        """Load a tree written by ``save``."""
        saved = {"scattered": None} | load_model(spark, path)
        saved["levels"] = [
            [_Split(**split) for split in splits] for splits in saved["levels"]
        ]
        return cls(**saved)
