"""K-means over embeddings in exact integer arithmetic, with pivot-based distance pruning.

Vectors are quantized and materialized once, together with their distances to fixed pivots. Each
iteration scans that table, computes distances only to the centroids that the pivot bounds cannot
prune, and shuffles one partial sum per task, cluster and component. Integer sums are independent
of order, so results do not depend on partitioning, and a dominant cluster does not cause skew.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, forall, lit, sha2, try_sum

from locusflow.functions.literals import create_local_dataframe
from locusflow.llm.batches import run_start_mask
from locusflow.llm.model_files import load_model, save_model
from locusflow.llm.pivots import (
    MAX_LENGTH,
    NearestCentroids,
    choose_pivots,
    nearest_centroids,
    pivot_distances,
)
from locusflow.storage.scratch import stage, workspace

_COMPONENT = np.dtype("<i4")
_DISTANCE = np.dtype("<f8")
_MAX_CHUNK_ELEMENTS = 1 << 18
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long, n_measured int"


@dataclass(frozen=True)
class ClusteringConfig:
    """K-means parameters. ``pivots`` and ``pivot_sample`` affect performance, not the clusters."""

    clusters: int = 8
    rounds: int = 10
    dimensions: int = 64
    # Each component x is quantized to floor(scale * x).
    scale: int = 1024
    # Initial centroids are the vectors with the smallest SHA-256 of "<seed>:<vec_id>", in order.
    seed: int = 3
    pivots: int = 8
    # Number of candidate vectors for pivot selection, taken in the same hash order.
    pivot_sample: int = 256

    def __post_init__(self):
        sizes = (
            self.clusters,
            self.dimensions,
            self.scale,
            self.pivots,
            self.pivot_sample,
        )
        if min(sizes) < 1 or self.rounds < 0:
            raise ValueError("sizes must be positive, and rounds must not be negative")


def _filter_valid_vectors(vectors: DataFrame, rule: ClusteringConfig) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).filter((array_size("embedding") == rule.dimensions) & is_finite)


def _quantize(embeddings: pa.Array, rule: ClusteringConfig) -> np.ndarray:
    scaled = np.floor(rule.scale * embeddings.flatten().to_numpy()).reshape(
        -1, rule.dimensions
    )
    if not (np.linalg.norm(scaled, axis=1) <= MAX_LENGTH).all():
        raise ValueError(
            "a vector is too long for 64-bit distances; choose a smaller scale"
        )
    return scaled.astype(_COMPONENT)


def _sample_by_hash(
    vectors: DataFrame, count: int, rule: ClusteringConfig
) -> np.ndarray:
    """Return up to ``count`` valid vectors with the lowest hashes, quantized.

    Rows are prefiltered by a hash threshold, so most tasks on a large table return no rows.
    """
    digest = sha2(concat(lit(f"{rule.seed}:"), col("vec_id").cast("string")), 256)
    fraction = 2 * count / max(vectors.count(), 1)
    while True:
        candidates = (
            vectors
            if fraction >= 1
            else vectors.filter(digest < f"{int(fraction * 2**64):016x}")
        )
        sorted_df = _filter_valid_vectors(candidates, rule).orderBy(
            digest.asc_nulls_last(), "embedding"
        )
        sample = [row.embedding for row in sorted_df.take(count)]
        if len(sample) == count or fraction >= 1:
            return _quantize(pa.array(sample, pa.list_(pa.float64())), rule)
        fraction *= 16


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return rows.cast(pa.binary())


def _binary_to_matrix(rows: pa.Array, dtype: np.dtype, width: int) -> np.ndarray:
    byte_offset = np.frombuffer(rows.buffers()[1], np.int32)[rows.offset]
    return np.frombuffer(
        rows.buffers()[2], dtype, len(rows) * width, byte_offset
    ).reshape(-1, width)


def _compute_pivot_batches(
    rule: ClusteringConfig, pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        points = _quantize(batch["embedding"], rule)
        pivot_dists = pivot_distances(points, pivots).astype(_DISTANCE)
        columns = [
            batch["vec_id"],
            _matrix_to_binary(points),
            _matrix_to_binary(pivot_dists),
        ]
        yield pa.record_batch(columns, ["vec_id", "point", "to_pivots"])


def _build_pivot_table(
    vectors: DataFrame, pivots: np.ndarray, rule: ClusteringConfig
) -> DataFrame:
    schema = "vec_id long, point binary, to_pivots binary"
    return _filter_valid_vectors(vectors, rule).mapInArrow(
        partial(_compute_pivot_batches, rule, pivots), schema
    )


def _search_nearest_centroids(
    centroids: np.ndarray, pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, NearestCentroids]]:
    """Yield chunks of the pivot table with their decoded points and nearest centroids.

    Chunks are sized so that all their distance bounds fit in memory.
    """
    chunk_size = max(_MAX_CHUNK_ELEMENTS // max(centroids.shape), 1)
    centroid_pivot_dists = pivot_distances(centroids, pivots)
    for batch in batches:
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            points = _binary_to_matrix(
                chunk["point"].cast(pa.binary()), _COMPONENT, centroids.shape[1]
            )
            pivot_dists = _binary_to_matrix(
                chunk["to_pivots"].cast(pa.binary()), _DISTANCE, len(pivots)
            )
            yield chunk, points, nearest_centroids(
                points, pivot_dists, centroids, centroid_pivot_dists
            )


def _sum_by_cluster(
    centroids: np.ndarray, pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(centroids.shape, np.int64)
    sizes = np.zeros(len(centroids), np.int64)
    for _, points, nearest in _search_nearest_centroids(centroids, pivots, batches):
        order = nearest.cluster.argsort()
        run_starts = np.flatnonzero(run_start_mask(nearest.cluster[order]))
        sums[nearest.cluster[order[run_starts]]] += np.add.reduceat(
            points[order], run_starts, dtype=np.int64
        )
        sizes += np.bincount(nearest.cluster, minlength=len(sizes))
    cluster, component = np.nonzero(np.broadcast_to(sizes[:, None], sums.shape))
    columns = [cluster, component, sums[cluster, component], sizes[cluster]]
    yield pa.record_batch(columns, ["cluster", "component", "total", "size"])


def _update_centroids(
    pivot_table: DataFrame, centroids: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration, collecting at most one row per centroid component."""
    totals = (
        pivot_table.drop("vec_id")
        .mapInArrow(
            partial(_sum_by_cluster, centroids, pivots),
            "cluster long, component long, total long, size long",
        )
        .groupBy("cluster", "component")
        .agg(F.sum(col("total").cast("decimal(28)")), F.sum("size"))
    )
    new_centroids = centroids.copy()
    for cluster, component, total, size in totals.collect():
        new_centroids[cluster, component] = int(total) // size
    return new_centroids


def _assign_clusters(
    centroids: np.ndarray, pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, _, nearest in _search_nearest_centroids(centroids, pivots, batches):
        yield pa.record_batch({"vec_id": chunk["vec_id"], **nearest._asdict()})


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model with integer ``centroids`` and materialized training ``assignments``.

    Each assignment has the ``vec_id``, its ``cluster``, the squared ``distance`` to that centroid,
    and ``n_measured``, the number of centroids that the pivot bounds could not prune.
    """

    rule: ClusteringConfig
    pivots: np.ndarray
    centroids: np.ndarray
    assignments: DataFrame

    @classmethod
    def fit(
        cls, vectors: DataFrame, rule: ClusteringConfig = ClusteringConfig()
    ) -> "Clustering":
        """Fit k-means to rows with a ``vec_id`` and an ``embedding``; other columns are ignored.

        Each iteration assigns every vector to its nearest centroid, breaking ties by lowest index,
        and updates each centroid to the mean of its vectors, rounded down. Empty clusters keep
        their centroid. Training stops early on convergence and ends with a final assignment pass.

        Embeddings that are null, have the wrong dimension, or contain a null or non-finite value
        are skipped. Rows are not deduplicated. When choosing initial centroids, null ids sort last
        and duplicate ids are ordered by embedding. With fewer vectors than clusters there is one
        centroid per vector, so empty input gives none. A vector whose squared distances could
        overflow 64 bits raises an error.
        """
        sample = _sample_by_hash(vectors, max(rule.clusters, rule.pivot_sample), rule)
        if not len(sample):
            return cls(
                rule,
                sample,
                sample,
                create_local_dataframe(vectors.sparkSession, [], _ASSIGNMENT_SCHEMA),
            )
        centroids = sample[: rule.clusters]
        pivots = choose_pivots(sample[: rule.pivot_sample], rule.pivots)
        with workspace(vectors.sparkSession) as materialize:
            pivot_table = materialize(_build_pivot_table(vectors, pivots, rule))
            for _ in range(rule.rounds):
                prev_centroids, centroids = centroids, _update_centroids(
                    pivot_table, centroids, pivots
                )
                if (prev_centroids == centroids).all():
                    break
            assignments = pivot_table.mapInArrow(
                partial(_assign_clusters, centroids, pivots), _ASSIGNMENT_SCHEMA
            )
            return cls(rule, pivots, centroids, stage(assignments))

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Assign valid vectors to their nearest centroids without a shuffle.

        The result is empty if the model has no centroids.
        """
        if not len(self.centroids):
            return self.assignments
        pivot_table = _build_pivot_table(vectors, self.pivots, self.rule)
        return pivot_table.mapInArrow(
            partial(_assign_clusters, self.centroids, self.pivots), _ASSIGNMENT_SCHEMA
        )

    def cluster_table(self) -> DataFrame:
        """Return each cluster's ``centroid``, ``size`` and ``inertia`` (total squared distance)."""
        totals = self.assignments.groupBy("cluster").agg(
            F.count("*"), try_sum("distance")
        )
        stats_by_cluster = {cluster: stats for cluster, *stats in totals.collect()}
        rows = (
            (cluster, centroid, *stats_by_cluster.get(cluster, (0, 0)))
            for cluster, centroid in enumerate(self.centroids.tolist())
        )
        schema = "cluster int, centroid array<int>, size long, inertia long"
        return create_local_dataframe(self.assignments.sparkSession, rows, schema)

    def save(self, path: str) -> None:
        """Save the config, centroids, pivots and assignments to a new path."""
        points = {"pivots": self.pivots.tolist(), "centroids": self.centroids.tolist()}
        params = {"rule": asdict(self.rule), **points}
        save_model(
            self.assignments.sparkSession,
            path,
            params,
            {"assignments": self.assignments},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clustering":
        """Load a model written by ``save``."""
        saved = load_model(spark, path)
        points = (np.array(saved[name], _COMPONENT) for name in ("pivots", "centroids"))
        return cls(ClusteringConfig(**saved["rule"]), *points, saved["assignments"])
