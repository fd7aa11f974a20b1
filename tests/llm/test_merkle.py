from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from locusflow.functions.literals import create_local_dataframe
from locusflow.llm.merkle import (
    MerkleTreeConfig,
    build_manifest,
    find_unlisted_rows,
    verify_manifest,
)
from tests.llm.support import EDGE_CASE_ROWS, random_text
from tests.support import assert_same_rows, only_scalable_plans

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_tree(nodes, fan_out):
    """Return the Merkle root and each node's proof: its left and right sibling digests per level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = [
        nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
    ]
    root, parent_proofs = reference_tree(
        [digest(*siblings) for siblings in sibling_groups], fan_out
    )
    return root, [
        [("".join(siblings[:pos]), "".join(siblings[pos + 1 :])), *proof]
        for siblings, proof in zip(sibling_groups, parent_proofs)
        for pos in range(len(siblings))
    ]


def reference_manifest(rows, fan_out=3):
    """Return the expected (doc_id, source, index, leaf, subroot, root, proof) for each row."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    groups = [
        sorted(
            (row[0] is None, row[0], leaf_hash(row)) for row in rows if row[1] == source
        )
        for source in sources
    ]
    subtrees = [
        reference_tree([leaf for *_, leaf in group], fan_out) for group in groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (doc_id, source, index, leaf, subroot, root, proofs[index] + subroot_proof)
        for source, group, (subroot, proofs), subroot_proof in zip(
            sources, groups, subtrees, subroot_proofs
        )
        for index, (_, doc_id, leaf) in enumerate(group)
    ]


def fold(node_hash, proof):
    for left_siblings, right_siblings in proof:
        node_hash = digest(left_siblings, node_hash, right_siblings)
    return node_hash


def collect_manifest(manifest):
    return [
        (*row[:6], [(step.before.hex(), step.after.hex()) for step in row.proof])
        for row in manifest.collect()
    ]


def table(spark, rows):
    conflicting_cols = (
        "tree",
        "index",
        "width",
        "digest",
        "key",
        "leaf",
        "root",
        "proof",
        "id",
        "a.b",
    )
    return create_local_dataframe(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(conflicting_cols, lit("own"))
    )


def make_source_rows(rows_per_source):
    sources = [
        source for source, count in rows_per_source.items() for _ in range(count)
    ]
    return [
        (n * 37 % 101 - 50, source, "en", n, random_text(n, 5))
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize("fan_out", [2, 3, 5])
def test_digests_and_proofs_match_reference_tree(spark, fan_out):
    # The last two sources would sort in the opposite order under UTF-16.
    rows = make_source_rows({None: 2, "": 1, "-": 3, "B": 4, "a": 28, "￿": 9, "😀": 10})
    rows += [(doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_ROWS]
    with only_scalable_plans(spark):
        manifest = build_manifest(
            table(spark, rows).repartition(3), MerkleTreeConfig(fan_out=fan_out)
        )
    assert_same_rows(collect_manifest(manifest), reference_manifest(rows, fan_out))


def test_manifest_handles_single_row_and_empty_tables(spark):
    row = (7, "web", "en", 1, "é")
    leaf = digest("1:7", "3:web", "2:en", "1:1", "2:é")
    assert collect_manifest(build_manifest(table(spark, [row]))) == [
        (7, "web", 0, leaf, leaf, leaf, [])
    ]
    empty_df = table(spark, [])
    assert verify_manifest(empty_df, build_manifest(empty_df)).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_saved_manifest_detects_modified_deleted_and_inserted_rows(spark, tmp_path):
    unchanged = [(n, "web", "en", 1, "x") for n in range(5)] + [
        (None, None, None, None, None)
    ]
    duplicates = [(9, "web", "en", 1, "copy")] * 12
    old_rows = [
        (10, "web", "en", 0, None),
        (11, "web", "en", 2, "ab"),
        (12, "web", "en", 1, "gone"),
    ]
    new_rows = [
        (10, "web", "en", 0, ""),
        (11, "we", "ben", 2, "ab"),
        (13, "web", "en", 1, "new"),
    ]
    build_manifest(table(spark, unchanged + duplicates + old_rows)).write.parquet(
        f"{tmp_path}/manifest"
    )

    manifest = spark.read.parquet(f"{tmp_path}/manifest")
    current_df = table(spark, unchanged + duplicates[:1] + new_rows)
    leaf_by_id = {row[0]: leaf_hash(row) for row in unchanged + duplicates + new_rows}
    expected = [
        (
            doc_id,
            doc_id in leaf_by_id and fold(leaf_by_id[doc_id], proof) or None,
            doc_id not in (10, 11, 12),
        )
        for doc_id, *_, proof in reference_manifest(unchanged + duplicates + old_rows)
    ]
    assert_same_rows(
        verify_manifest(current_df, manifest).select(
            "doc_id", "folded_root", "verified"
        ),
        expected,
    )
    assert_same_rows(
        find_unlisted_rows(current_df, manifest),
        [(row[0], leaf_hash(row)) for row in new_rows],
    )


def test_supports_custom_field_and_group_columns(spark):
    config = MerkleTreeConfig(fields=["a.b", "text"], group="leaf")
    [entry] = build_manifest(table(spark, [(1, "web", "en", 1, "x")]), config).collect()
    assert (entry.group, entry.root) == ("own", digest("3:own", "1:x"))
