"""A classification tree on allele presence, with Gini splits and cost-complexity pruning.

MLlib's tree has no pruning and no minimum size for a split, and it would grow a number of nodes
proportional to the data before any could be pruned. Here a node is expanded only while it could
still be part of the pruned tree, which leaves fewer than ``1 / complexity`` open nodes at any time.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, get

from locusflow.functions.literals import array_literal, create_local_dataframe
from locusflow.operators.encoding import Vocabulary
from locusflow.operators.patterns import (
    deduplicate_rows,
    gram_matrices,
    matrix_batches,
    to_single_lane,
)
from locusflow.schema import class_column
from locusflow.settings import Settings

# The split conditions on the path to a node, as (allele rank, is carried) pairs.
_Conditions = frozenset[tuple[int, bool]]


@dataclass
class Node:
    """Node i sends non-carriers of the allele ranked ``split`` to 2i, and carriers to 2i + 1."""

    node_id: int
    counts: tuple[int, int] = (0, 0)
    split: int | None = None
    children: tuple["Node", ...] = ()
    is_open: bool = True

    @property
    def depth(self) -> int:
        """The number of splits above this node."""
        return self.node_id.bit_length() - 1

    @property
    def label(self) -> int:
        """The majority label; 0 on a tie."""
        return int(self.counts[1] > self.counts[0])

    @property
    def errors(self) -> int:
        """The number of training samples that this node would misclassify as a leaf."""
        return min(self.counts)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def open_nodes(
        self, path_conditions: _Conditions = frozenset()
    ) -> Iterator[tuple[_Conditions, "Node"]]:
        """Yield each unexpanded node in this subtree, with the split conditions on its path."""
        if self.is_open:
            yield path_conditions, self
        for carried, child in zip((False, True), self.children):
            yield from child.open_nodes(path_conditions | {(self.split, carried)})

    def leaf_id_sql(self) -> str:
        """Build SQL for the ID of the leaf in this subtree that a row's ``features`` route to."""
        return self._routing_sql(lambda leaf: f"{leaf.node_id}L")

    def label_sql(self) -> str:
        """Build SQL for the majority label of the leaf that a row's ``features`` route to."""
        return self._routing_sql(lambda leaf: str(leaf.label))

    def _routing_sql(self, leaf_to_sql: Callable[["Node"], str]) -> str:
        if not self.children:
            return leaf_to_sql(self)
        non_carrier_sql, carrier_sql = (
            child._routing_sql(leaf_to_sql) for child in self.children
        )
        return f"if(array_contains(features, {self.split}), {carrier_sql}, {non_carrier_sql})"


@dataclass(frozen=True)
class Tree:
    """A fitted tree. Without training samples it has no nodes."""

    root: Node
    vocabulary: Vocabulary
    classes: tuple[str, str]

    @classmethod
    def from_node_table(
        cls, nodes_df: DataFrame, vocabulary: Vocabulary, classes: tuple[str, str]
    ) -> "Tree":
        """Rebuild a tree from the output of ``node_table``."""
        rows_by_id = {row.node_id: row for row in nodes_df.collect()}

        def build_node(node_id: int) -> Node:
            row = rows_by_id[node_id]
            counts = tuple(row[class_column("n", label)] for label in classes)
            if row.split_allele is None:
                return Node(node_id, counts, is_open=False)
            rank = vocabulary.alleles.index(row.split_allele) + 1
            return Node(
                node_id,
                counts,
                rank,
                (build_node(2 * node_id), build_node(2 * node_id + 1)),
                False,
            )

        return cls(build_node(1) if rows_by_id else Node(1), vocabulary, classes)

    @property
    def nodes(self) -> list[Node]:
        """All nodes that training samples reach, in pre-order."""
        return [node for node in self.root.walk() if sum(node.counts)]

    @property
    def leaves(self) -> list[Node]:
        """The nodes that have no children."""
        return [node for node in self.nodes if not node.children]

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node with its split, its training counts and its majority class."""
        count_fields = ", ".join(
            f"{class_column('n', label)} long" for label in self.classes
        )
        rows = [
            (
                node.node_id,
                node.depth,
                self.vocabulary.allele(node.split) if node.split else None,
                *node.counts,
                self.classes[node.label],
            )
            for node in self.nodes
        ]
        schema = f"node_id long, depth int, split_allele string, {count_fields}, predicted_descent string"
        return create_local_dataframe(spark, rows, schema)

    def rule_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per leaf, listing the alleles a sample must carry and lack to reach it."""
        splits_by_id = {node.node_id: node.split for node in self.nodes}

        def format_path_alleles(leaf: Node, carried: bool) -> str:
            path = [
                leaf.node_id >> levels_up for levels_up in reversed(range(leaf.depth))
            ]
            split_ranks = [
                splits_by_id[node_id // 2]
                for node_id in path
                if bool(node_id & 1) == carried
            ]
            return ", ".join(map(self.vocabulary.allele, split_ranks))

        rows = [
            (
                leaf.node_id,
                format_path_alleles(leaf, carried=True),
                format_path_alleles(leaf, carried=False),
                self.classes[leaf.label],
                sum(leaf.counts),
                max(leaf.counts),
            )
            for leaf in self.leaves
        ]
        rule_fields = (
            "node_id long, carries string, lacks string, predicted_descent string"
        )
        return create_local_dataframe(
            spark, rows, f"{rule_fields}, n long, correct long"
        )

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add the ``node_id``, second-class share and majority class of each sample's leaf."""
        leaves = self.leaves
        leaf_position = array_position(
            array_literal((leaf.node_id for leaf in leaves), "long"), col("node_id")
        )

        def lookup_leaf_value(values: list[object], data_type: str) -> Column:
            return get(
                array_literal(values, data_type), (leaf_position - 1).cast("int")
            )

        shares = [leaf.counts[1] / sum(leaf.counts) for leaf in leaves]
        majority_classes = [self.classes[leaf.label] for leaf in leaves]
        return encoded_df.withColumn(
            "node_id", expr(self.root.leaf_id_sql())
        ).withColumns(
            {
                class_column("p", self.classes[1]): lookup_leaf_value(shares, "double"),
                "predicted_descent": lookup_leaf_value(majority_classes, "string"),
            }
        )


def fit_tree(patterns: DataFrame, vocabulary: Vocabulary, settings: Settings) -> Tree:
    """Grow and prune a tree on staged patterns with the label counts ``n0`` and ``n1``."""
    all_ranks = range(1, len(vocabulary) + 1)
    [tree] = fit_trees(to_single_lane(patterns), vocabulary, [all_ranks], settings)
    return tree


def fit_trees(
    patterns: DataFrame,
    vocabulary: Vocabulary,
    ranks_by_lane: Sequence[Sequence[int]],
    settings: Settings,
) -> list[Tree]:
    """Grow and prune a tree per lane of staged patterns with the count arrays ``n0`` and ``n1``.

    ``ranks_by_lane`` lists the features each lane may split on; ties go to the one listed first.

    Each Spark pass counts, for every open node, the carriers of all alleles and pairs of alleles.
    The former determine the node's split and the latter its children's, so a pass grows two levels.
    All trees share the passes, and nodes with the same path conditions are aggregated together.
    """
    roots = [Node(1) for _ in ranks_by_lane]
    for lanes in matrix_batches(
        range(len(roots)), len(vocabulary), each=len(deduplicate_rows)
    ):
        while active_roots := {
            lane: roots[lane] for lane in lanes if any(roots[lane].open_nodes())
        }:
            for lane, node, pair_counts in _count_open_nodes(
                patterns, active_roots, len(vocabulary)
            ):
                _split_two_levels(node, pair_counts, ranks_by_lane[lane], settings)
            for root in active_roots.values():
                _prune(root, settings.complexity * root.errors)
    return [Tree(root, vocabulary, settings.classes) for root in roots]


def _count_open_nodes(
    patterns: DataFrame, roots: dict[int, Node], vocabulary_size: int
) -> Iterator[tuple[int, Node, np.ndarray]]:
    """Yield each open node with its lane and its allele co-occurrence counts by label."""
    weights = {
        f"n{y}_{lane}": expr(f"n{y}[{lane}]")
        for lane in roots
        for y in deduplicate_rows
    }
    nodes_by_conditions = defaultdict(list)
    for position, (lane, root) in enumerate(roots.items()):
        weight_slice = slice(
            position * len(deduplicate_rows), (position + 1) * len(deduplicate_rows)
        )
        for conditions, node in root.open_nodes():
            nodes_by_conditions[conditions].append((lane, node, weight_slice))

    zero_counts = np.broadcast_to(
        0, (vocabulary_size + 1, vocabulary_size + 1, len(weights))
    )
    for batch in matrix_batches(
        list(nodes_by_conditions), vocabulary_size, each=len(weights)
    ):
        routing_sql = f"posexplode(array({', '.join(map(_conditions_sql, batch))})) AS (part, is_met)"
        routed_df = (
            patterns.selectExpr("*", routing_sql).filter("is_met").withColumns(weights)
        )
        counts = gram_matrices(routed_df, "part", list(weights), vocabulary_size)
        for index, conditions in enumerate(batch):
            for lane, node, weight_slice in nodes_by_conditions[conditions]:
                yield lane, node, counts.get(index, zero_counts)[:, :, weight_slice]


def _conditions_sql(conditions: _Conditions) -> str:
    predicates = (
        f"array_contains(features, {rank}) = {carried}"
        for rank, carried in sorted(conditions)
    )
    return " AND ".join(predicates) or "true"


def _split_two_levels(
    node: Node, pair_counts: np.ndarray, ranks: Sequence[int], settings: Settings
) -> None:
    _split(node, pair_counts[0], ranks, settings)
    if node.children:
        non_carriers, carriers = node.children
        _split(non_carriers, pair_counts[0] - pair_counts[node.split], ranks, settings)
        _split(carriers, pair_counts[node.split], ranks, settings)


def _purity(counts: tuple[int, int]) -> Fraction:
    """Return node size minus size-weighted Gini impurity, as a fraction so that ties are exact."""
    return Fraction(counts[0] ** 2 + counts[1] ** 2, sum(counts))


def _split(
    node: Node, carriers_by_rank: np.ndarray, ranks: Sequence[int], settings: Settings
) -> None:
    """Apply a node's best allowed split, if any. Row 0 of the counts holds the node's totals."""
    counts = [tuple(label_counts) for label_counts in carriers_by_rank.tolist()]
    node.counts, node.is_open = counts[0], False
    if sum(node.counts) < settings.min_split or node.depth >= settings.max_depth:
        return
    best_purity = _purity(node.counts)
    for rank in ranks:
        carriers = counts[rank]
        non_carriers = (node.counts[0] - carriers[0], node.counts[1] - carriers[1])
        if min(sum(non_carriers), sum(carriers)) < settings.min_leaf:
            continue
        purity = _purity(non_carriers) + _purity(carriers)
        if purity > best_purity:
            best_purity, node.split = purity, rank
            node.children = (
                Node(2 * node.node_id, non_carriers),
                Node(2 * node.node_id + 1, carriers),
            )


def _prune(node: Node, split_penalty: Fraction) -> Fraction:
    """Prune every subtree whose splits do not reduce the cost, and return the node's lowest cost.

    The cost is the error count plus a penalty per split. An open node is assumed to reach zero
    errors with one more split, so anything pruned early would also be pruned from the full tree.
    """
    if node.children or node.is_open:
        cost = split_penalty + sum(
            _prune(child, split_penalty) for child in node.children
        )
        if cost < node.errors:
            return cost
    node.split, node.children, node.is_open = None, (), False
    return Fraction(node.errors)
