import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, when

from locusflow.functions.literals import create_local_dataframe
from locusflow.llm.sharding import MAX_SHARDS, ShardTree
from tests.llm.support import EDGE_CASE_ROWS, assert_preserves_columns, make_documents
from tests.support import assert_same_rows, only_scalable_plans


def reference_shards(rows, first_shard, n_shards, root_widths=None):
    """Map each ID to its shard, given (id, text, *coordinates) rows with distinct coordinates."""
    if n_shards == 1:
        return {row[0]: first_shard for row in rows}
    widths = [max(column) - min(column) for column in list(zip(*rows))[2:]]
    root_widths = root_widths or widths
    split_axis = max(range(len(widths)), key=lambda i: widths[i] / root_widths[i])
    rows, n_left = sorted(rows, key=lambda row: row[2 + split_axis]), n_shards // 2
    sizes = [len(row[1]) + 1 for row in rows]
    split_index = min(
        range(len(rows)),
        key=lambda i: abs(sum(sizes[:i]) - sum(sizes) * n_left // n_shards),
    )
    return reference_shards(
        rows[:split_index], first_shard, n_left, root_widths
    ) | reference_shards(
        rows[split_index:], first_shard + n_left, n_shards - n_left, root_widths
    )


def shard_bytes(manifest):
    slots, sizes = defaultdict(list), Counter()
    for row in manifest:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


@pytest.mark.usefixtures("as_if_large")
def test_shard_tree_matches_recursive_reference(spark):
    rng = random.Random(8)
    rows = [
        (n, "x" * rng.randint(0, 60), rng.random(), rng.paretovariate(1))
        for n in range(600)
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id long, text string, a double, b double"
    )
    total_bytes = sum(len(row[1]) + 1 for row in rows)
    tree = ShardTree.fit(docs, ["a", "b"], target_bytes=total_bytes // 5 + 1)
    assert tree.shards == 5
    assert_same_rows(
        tree.manifest().select("doc_id", "shard"), reference_shards(rows, 0, 5).items()
    )


def test_splits_skewed_source_and_large_duplicate_group_but_not_small_groups(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id",
        "if(id < 2000, 'the same page', concat('page number ', id DIV 4)) AS text",
        "if(id < 4000, 'big', string(id DIV 400)) AS source",
    )
    manifest = ShardTree.fit(docs, ["source"], shards=8).manifest().collect()
    sizes = shard_bytes(manifest)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.05 * min(
        sizes.values()
    )
    assert (
        len({(row.text_crc32, row.shard) for row in manifest if row.doc_id >= 2000})
        == 1000
    )


def test_gather_copies_colocates_duplicates_across_languages(spark, tmp_path):
    docs = spark.range(1200).selectExpr(
        "id AS doc_id",
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN '' ELSE concat('page number ', id DIV 3) END AS text",
        "nullif(string(id % 7), '0') AS lang",
    )
    tree = ShardTree.fit(docs, ["lang"], shards=4, gather_copies=True)
    manifest = tree.manifest().collect()
    sizes = shard_bytes(manifest)
    assert len(sizes) == 4 and max(sizes.values()) < 1.05 * min(sizes.values())
    assert len({(row.text_crc32, row.shard) for row in manifest}) == 401

    tree.save(f"{tmp_path}/tree")
    assigned = ShardTree.load(spark, f"{tmp_path}/tree").assign(docs)
    assert_same_rows(
        assigned.select("doc_id", "shard"), [(r.doc_id, r.shard) for r in manifest]
    )


def test_edge_case_rows_appear_exactly_once_in_manifest_and_output(spark, tmp_path):
    edge_case_score = expr(
        "CASE doc_id WHEN 900 THEN 'NaN' WHEN 901 THEN '-Inf' WHEN 903 THEN '1e300' END"
    )
    docs = make_documents(spark, EDGE_CASE_ROWS).withColumns(
        {
            "score": edge_case_score.cast("double"),
            "lang": when(col("doc_id") > 904, "en"),
        }
    )
    with only_scalable_plans(spark):
        tree = ShardTree.fit(docs, ["lang", "score", "n_chars"], shards=4)
        manifest = tree.manifest().collect()
        tree.write(docs, str(tmp_path / "shards"))
    assert set(shard_bytes(manifest)) <= {0, 1, 2, 3}
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        [r[:3] for r in manifest], [(i, len(t) + 1, zlib.crc32(t)) for i, t in encoded]
    )

    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written.select("doc_id", "shard"), [(row.doc_id, row.shard) for row in manifest]
    )
    assert_preserves_columns(written, docs)


def test_empty_input_returns_empty_manifest(spark):
    assert (
        ShardTree.fit(make_documents(spark, []), ["lang"], shards=2)
        .manifest()
        .isEmpty()
    )


def test_raises_when_shard_count_exceeds_broadcast_limit(spark):
    with pytest.raises(ValueError, match="make them larger"):
        ShardTree.fit(
            make_documents(spark, [(1, "x" * MAX_SHARDS)]), ["lang"], target_bytes=1
        )
