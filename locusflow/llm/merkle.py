"""Merkle manifests: a single root hash for a table and a short inclusion proof for each row.

H is the SHA-256 of its concatenated inputs, with digests encoded as lowercase hex. Each row is a
leaf, each group's rows form a tree, and the groups' subroots are the leaves of a top-level tree.

All trees are built together, one level at a time. Each level is self-joined on computed sibling
indices, and the first node of each set of siblings emits the parent. Proofs are then propagated
down from the root, so steps shared by many leaves are shuffled only once. Every join key identifies
a node, so a large group does not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from locusflow.llm.corpus import column_named, null_safe_key, flatten_doc
from locusflow.operators.joins import lookup_join
from locusflow.operators.ranking import add_row_number
from locusflow.storage.scratch import Materializer, stage, workspace

_NODE_KEY_COLUMNS = ["tree", "index"]
_PROOF_TYPE = "array<struct<before: binary, after: binary>>"


@dataclass(frozen=True)
class MerkleTreeConfig:
    """The columns hashed into each leaf, and how leaves are grouped into trees."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "source"
    # Number of consecutive nodes that share a parent. Each level needs fan_out - 1 joins.
    fan_out: int = 3

    def __post_init__(self):
        if not self.fields or self.fan_out < 2:
            raise ValueError("give at least one field, and a fan_out of 2 or more")

    def leaf(self) -> Column:
        """Hash a row's fields, encoding each as ``-`` if null and ``<bytes>:<value>`` otherwise."""
        values = (column_named(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(v).cast("string"), lit(":"), v) for v in values
        )
        return sha2(
            concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256
        )


def to_hex(digests: Column | str) -> Column:
    """Encode binary digests as lowercase hex."""
    return lower(F.hex(digests))


def _hash_digests(*digests: Column | str) -> Column:
    return unhex(sha2(to_hex(concat(*digests)), 256))


def fold_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root hash from a leaf and its proof. Returns null for a null leaf."""
    return to_hex(
        aggregate(
            proof,
            unhex(leaf),
            lambda acc, step: _hash_digests(step.before, acc, step.after),
        )
    )


def _sibling_index(shift: int, fan_out: int) -> Column:
    """Return the index of the sibling ``shift`` positions ahead, wrapping within the same parent."""
    index = col("index")
    if fan_out == 2:
        return index.bitwiseXOR(1)
    return index - index % fan_out + (index + shift) % fan_out


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add the concatenated digests of the siblings ``before`` and ``after`` each node."""
    joined, before, after = nodes, [], []
    for shift in range(1, fan_out):
        sibling_col = f"sibling_{shift}"
        shifted = nodes.select(
            "tree", _sibling_index(fan_out - shift, fan_out), "digest"
        )
        joined = joined.join(
            shifted.toDF(*_NODE_KEY_COLUMNS, sibling_col), _NODE_KEY_COLUMNS, "left"
        )
        wraps_around = col("index") % fan_out + shift >= fan_out
        before.append(coalesce(when(wraps_around, col(sibling_col)), lit(b"")))
        after.append(coalesce(when(~wraps_around, col(sibling_col)), lit(b"")))
    return joined.select(
        *nodes.columns, concat(*before).alias("before"), concat(*after).alias("after")
    )


def _build_parent_level(level: DataFrame, fan_out: int) -> DataFrame:
    """Build the next level up. A tree already reduced to one node keeps its digest unchanged."""
    digest = when(col("width") > 1, _hash_digests("digest", "after")).otherwise(
        col("digest")
    )
    return level.filter(col("index") % fan_out == 0).select(
        "tree",
        expr(f"index DIV {fan_out} AS index"),
        expr(f"(width - 1) DIV {fan_out} + 1 AS width"),
        digest.alias("digest"),
    )


def _build_levels(
    nodes: DataFrame, max_width: int, fan_out: int, materialize: Materializer
) -> tuple[list[DataFrame], DataFrame]:
    """Build trees bottom-up from ``nodes``, returning the materialized levels and each tree's root.

    Each node has a ``tree``, a zero-based ``index``, the ``width`` of its level, and a ``digest``.
    """
    levels = []
    while max_width > 1 or not levels:
        levels.append(materialize(_with_siblings(nodes, fan_out)))
        nodes = _build_parent_level(levels[-1], fan_out)
        max_width = -(-max_width // fan_out)
    return levels, nodes


def _propagate_proofs(
    nodes: DataFrame, levels: Sequence[DataFrame], fan_out: int
) -> DataFrame:
    """Propagate ``subroot`` and ``proof`` from ``nodes`` to the leaves, extending proofs per level."""
    step = array(struct("before", "after"))
    proof = when(col("width") > 1, concat(step, "proof")).otherwise(col("proof"))
    for level in reversed(levels):
        parents = nodes.select("tree", col("index").alias("parent"), "subroot", "proof")
        children = level.withColumn("parent", expr(f"index DIV {fan_out}"))
        nodes = children.join(parents, ["tree", "parent"]).withColumn("proof", proof)
    return nodes


def _assign_leaf_positions(
    docs: DataFrame, config: MerkleTreeConfig, materialize: Materializer
) -> tuple[DataFrame, int, int]:
    """Return the rows as leaf nodes, the number of trees, and the largest tree's leaf count."""
    group = column_named(config.group).cast("string")
    leaves = materialize(
        docs.select(
            col("doc_id").cast("long"),
            group.alias("group"),
            null_safe_key(group).alias("key"),
            unhex(config.leaf()).alias("digest"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    # The serial breaks ties so identical rows don't skew the sort; their order is not observable.
    sort_keys = ["key", asc_nulls_last("doc_id"), "digest", "serial"]
    numbered = add_row_number(leaves, sort_keys, "number")
    group_ranges = numbered.groupBy("key").agg(
        F.min("number").alias("first"), count("*").alias("width")
    )
    trees = add_row_number(materialize(group_ranges), ["first"], "tree")
    n_trees, max_width = trees.agg(count("*"), zeroifnull(F.max("width"))).first()
    leaf_nodes = lookup_join(numbered, trees, ["key"]).selectExpr(
        "tree", "number - first AS index", "width", "digest", "doc_id", "`group`"
    )
    return materialize(leaf_nodes), n_trees, max_width


def build_manifest(
    docs: DataFrame, config: MerkleTreeConfig = MerkleTreeConfig()
) -> DataFrame:
    """Build a materialized manifest with one entry per row. Texts are read once and not shuffled.

    The columns are ``doc_id``, ``group``, the zero-based ``index`` within the group, the hex digests
    ``leaf``, ``subroot`` and ``root``, and the ``proof``: for each level from leaf to root, the
    binary digests of the siblings ``before`` and ``after`` the node on the path.

    Leaves are sorted by id, nulls last, with ties broken by leaf hash. Groups are sorted by their
    UTF-8 bytes, null first. The last parent of a level may have fewer children, even just one, and
    is still hashed. However, a group's only leaf is its subroot, and a sole subroot is the root.
    Each duplicate row gets its own leaf. Null and empty fields hash differently, texts are hashed
    in full at any length, columns outside ``fields`` are ignored regardless of their names, and
    empty input gives an empty manifest.
    """
    with workspace(docs.sparkSession) as materialize:
        leaves, n_trees, max_width = _assign_leaf_positions(docs, config, materialize)
        group_levels, subroots = _build_levels(
            leaves, max_width, config.fan_out, materialize
        )
        top_tree_leaves = subroots.selectExpr(
            "0L AS tree", "tree - 1 AS index", f"{n_trees}L AS width", "digest"
        )
        top_tree_levels, root_node = _build_levels(
            top_tree_leaves, n_trees, config.fan_out, materialize
        )
        [root] = root_node.agg(to_hex(F.max("digest"))).first()

        root_with_proof = root_node.withColumns(
            {"subroot": col("digest"), "proof": array().cast(_PROOF_TYPE)}
        )
        subroot_proofs = _propagate_proofs(
            root_with_proof, top_tree_levels, config.fan_out
        ).selectExpr("index + 1 AS tree", "0L AS index", "digest AS subroot", "proof")
        entries = _propagate_proofs(
            materialize(subroot_proofs), group_levels, config.fan_out
        ).select(
            "doc_id",
            "group",
            "index",
            to_hex("digest").alias("leaf"),
            to_hex("subroot").alias("subroot"),
            lit(root).cast("string").alias("root"),
            "proof",
        )
        return stage(entries)


def verify_manifest(
    docs: DataFrame, manifest: DataFrame, config: MerkleTreeConfig = MerkleTreeConfig()
) -> DataFrame:
    """Verify each entry of a stored manifest, adding ``folded_root`` and ``verified`` columns.

    An entry is verified if folding its proof with the leaf hash of the current row with its id
    reproduces the root. If several rows share the id, the original row is used when present and the
    smallest leaf hash otherwise, so entries for duplicate rows verify as long as one copy remains.
    Null ids match each other. If no row has the id, ``folded_root`` is null and verification fails.
    """
    id_key = null_safe_key(col("doc_id").cast("long").cast("string")).alias("id")
    with workspace(docs.sparkSession) as materialize:
        current_leaves = materialize(
            docs.select(id_key, config.leaf().alias("leaf")).distinct()
        )
        fallback_leaves = current_leaves.groupBy("id").agg(
            F.min("leaf").alias("stand_in")
        )
        missing_leaves = stage(
            manifest.select(id_key, "leaf")
            .distinct()
            .join(current_leaves, ["id", "leaf"], "left_anti")
            .join(fallback_leaves, "id", "left")
            .withColumn("is_lost", lit(True))
        )
    entries = manifest.select(id_key, "leaf", struct("*").alias("doc"))
    annotated = lookup_join(entries, missing_leaves, ["id", "leaf"])
    resolved_leaf = when(col("is_lost"), col("stand_in")).otherwise(col("leaf"))
    folded = flatten_doc(
        annotated, {"folded_root": fold_proof(resolved_leaf, "doc.proof")}
    )
    return folded.withColumn("verified", col("folded_root").eqNullSafe(col("root")))


def find_unlisted_rows(
    docs: DataFrame, manifest: DataFrame, config: MerkleTreeConfig = MerkleTreeConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``leaf`` for each distinct row added or changed since the manifest."""
    current_leaves = docs.select(
        col("doc_id").cast("long"), config.leaf().alias("leaf")
    ).distinct()
    return current_leaves.join(
        manifest.select("leaf").distinct(), "leaf", "left_anti"
    ).select("doc_id", "leaf")
