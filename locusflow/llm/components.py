"""Connected components of an edge list, using alternating small-star and large-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases
the edge count. The small-star step also merges any other nodes that are connected within a task,
which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from locusflow.llm.batches import rebatch_by_key
from locusflow.storage.scratch import stage, workspace

LINK_SCHEMA = "node long, parent long"


class UnionFind:
    """Vectorized disjoint-set structure over the nodes within one task."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = np.unique(nodes)
        self.roots = np.arange(len(self.nodes))

    def index(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the given nodes in ``self.nodes`` and ``self.roots``."""
        return np.searchsorted(self.nodes, nodes)

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets at each pair of indices."""
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the smallest node in its set."""
        parents = self.nodes[self.roots]
        non_root = parents != self.nodes
        return pa.record_batch(
            {"node": self.nodes[non_root], "parent": parents[non_root]}
        )


def _merge_partition_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node"):
        nodes = edges["node"].to_numpy()
        parents = edges["parent"].to_numpy()
        union_find = UnionFind(np.concatenate((nodes, parents)))
        union_find.merge(union_find.index(nodes), union_find.index(parents))
        yield union_find.links()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge must point from a ``node`` to a smaller ``parent``. Skew on ``parent`` is safe, since
    it is only the key of an aggregation and of a join that Spark can split. Each ``node`` should
    have few edges, which holds when every task emits the edges of a ``UnionFind``.
    """
    with workspace(edges.sparkSession) as materialize:
        while True:
            partitioned = edges.repartition("node").sortWithinPartitions("node")
            edges = materialize(
                partitioned.mapInArrow(_merge_partition_links, LINK_SCHEMA)
            )
            endpoints = edges.union(edges.select("parent", lit(None)))
            parent_updates = materialize(
                endpoints.groupBy("node")
                .agg(F.min("parent").alias("grandparent"), count("*").alias("degree"))
                .filter("grandparent IS NOT NULL AND degree > 1")
                .select(col("node").alias("parent"), "grandparent")
            )
            if parent_updates.isEmpty():
                return stage(edges.withColumnRenamed("parent", "root"))
            edges = edges.join(parent_updates, "parent", "left").select(
                "node", coalesce("grandparent", "parent").alias("parent")
            )
