import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, product
from math import ceil, comb, prod, sqrt

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from locusflow.functions.literals import create_local_dataframe
from locusflow.llm.draws import sample_hypergeometric, permute_index
from locusflow.llm.mixing import Mix, MixConfig, weights_by_name, round_robin_weights
from locusflow.llm.quotas import split_quotas
from tests.llm.support import EDGE_CASE_ROWS, random_text
from tests.support import assert_same_rows, only_scalable_plans, sorted_tuples

RULE = MixConfig(
    budget=1.5, max_epochs=2, block_words=50, min_shards=3, max_shard_blocks=500
)
SOURCES = ["B", "a", "hot", "hot", "hot", "é", "￿", "😀", None]
ROWS = [
    *((n, random_text(n, n * 7 % 450), SOURCES[n % 9]) for n in range(270)),
    *((doc_id, text, "odd") for doc_id, text in EDGE_CASE_ROWS),
    (999, " ", "wordless"),
]


def table(spark, rows):
    conflicting_cols = (
        "size",
        "rank",
        "row",
        "key",
        "weight",
        "words",
        "block",
        "shard",
        "meta.url",
    )
    docs = create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )
    return docs.withColumns(dict.fromkeys(conflicting_cols, lit("own")))


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(rows, weight_cycle=(3, 1, 2)):
    """Compute each source's size and target with exact fractions, capping one source at a time."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {
        name: weight_cycle[rank % len(weight_cycle)] for rank, name in enumerate(names)
    }
    remaining_budget, targets = Fraction(3, 2) * sizes.total(), {}
    while True:
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name, share in shares.items() if share > 2 * sizes[name]]
        if not over_cap:
            return sizes, targets | shares
        targets[over_cap[0]] = 2 * sizes[over_cap[0]]
        remaining_budget -= targets[over_cap[0]]
        del weights[over_cap[0]]


def assert_matches_distribution(counts, probabilities):
    """Assert that Pearson's chi-squared statistic is below its mean plus five standard deviations."""
    assert counts.keys() <= probabilities.keys()
    expected = {outcome: p * counts.total() for outcome, p in probabilities.items()}
    cells = [(counts[outcome], n) for outcome, n in expected.items() if n >= 5]
    assert sum((observed - n) ** 2 / n for observed, n in cells) < len(
        cells
    ) + 5 * sqrt(2 * len(cells))


@pytest.fixture(scope="module")
def mix(spark):
    with only_scalable_plans(spark):
        return Mix.plan(
            table(spark, ROWS).repartition(3), round_robin_weights([3, 1, 2]), RULE
        )


def test_hypergeometric_samples_match_exact_distribution(spark):
    cases = [
        (0, 0, 0),
        (9, 9, 4),
        (9, 3, 9),
        (10, 7, 6),
        (900, 300, 450),
        (10**12, 4, 5 * 10**11),
    ]
    sample_col = sample_hypergeometric(*map(col, ("total", "marked", "drawn", "key")))
    cases_df = create_local_dataframe(
        spark, cases, "total long, marked long, drawn long"
    )
    counts = defaultdict(Counter)
    keyed_df = cases_df.selectExpr("*", "explode(sequence(1, 3000)) AS key")
    for *params, x, n in (
        keyed_df.groupBy(*cases_df.columns, sample_col).count().collect()
    ):
        counts[tuple(params)][x] = n
    for total, marked, drawn in cases:
        combination_counts = {
            x: comb(drawn, x) * comb(total - drawn, marked - x)
            for x in range(marked + 1)
        }
        pmf = {x: n / comb(total, marked) for x, n in combination_counts.items() if n}
        assert_matches_distribution(counts[total, marked, drawn], pmf)


def test_permutations_are_bijective_and_uniformly_distributed(spark):
    def sample_permutations(size, n_keys):
        positions = sequence(lit(0), lit(size - 1))
        perm_col = transform(
            positions, lambda pos: permute_index(pos, lit(size), col("id"))
        )
        return [tuple(row[0]) for row in spark.range(n_keys).select(perm_col).collect()]

    assert all(
        sorted(perm) == list(range(size))
        for size in (1, 97)
        for perm in sample_permutations(size, 3)
    )
    all_perms = [perm for perm in product(range(4), repeat=4) if len(set(perm)) == 4]
    assert_matches_distribution(
        Counter(sample_permutations(4, 1200)), dict.fromkeys(all_perms, 1 / 24)
    )


def test_shard_quotas_are_exact_and_follow_multivariate_hypergeometric(spark):
    blocks = [3000, 0, 1500, 1000, 500]
    n_shards = 1500
    sources = create_local_dataframe(spark, enumerate(blocks), "rank long, blocks long")
    quotas, offsets = np.zeros((2, n_shards, len(blocks)), int)
    for row in split_quotas(sources, n_shards, seed=1).collect():
        quotas[row.shard, row.rank], offsets[row.shard, row.rank] = row.quota, row.first
    assert quotas.sum(axis=0).tolist() == blocks and set(quotas.sum(axis=1)) == {4}
    assert (offsets == (quotas.cumsum(axis=0) - quotas) * (quotas > 0)).all()

    samples = [
        sample for sample in product(range(5), repeat=len(blocks)) if sum(sample) == 4
    ]
    pmf = {
        sample: prod(map(comb, blocks, sample)) / comb(sum(blocks), 4)
        for sample in samples
    }
    assert_matches_distribution(Counter(map(tuple, quotas.tolist())), pmf)


def test_redistributes_excess_budget_and_meets_targets_to_nearest_word(mix):
    sizes, targets = reference_targets(ROWS)
    assert (
        0
        < sum(target == 2 * sizes[name] for name, target in targets.items())
        < len(targets)
    )
    usage = mix.usage()
    expected = [
        (i, count_words(text), sizes[s], float(targets[s])) for i, text, s in ROWS
    ]
    assert_same_rows(usage.drop("taken"), expected)

    sampled_words = Counter()
    partial_doc_counts = Counter()
    for row in usage.collect():
        assert row.taken <= 2 * row.size
        sampled_words[row.source_size, row.target] += row.taken
        partial_doc_counts[row.source_size, row.target] += (
            row.taken % max(row.size, 1) > 0
        )
    assert all(
        abs(n_words - target) <= 0.5 for (_, target), n_words in sampled_words.items()
    )
    assert max(partial_doc_counts.values()) == 1


def test_shards_are_balanced_with_contiguous_single_source_blocks(mix):
    blocks = defaultdict(list)
    for piece in mix.pieces.orderBy("offset").collect():
        blocks[piece.shard, piece.slot].append(piece)
    partial_block_counts = Counter()
    for pieces in blocks.values():
        [source] = {piece.source for piece in pieces}
        *offsets, n_words = accumulate((piece.length for piece in pieces), initial=0)
        assert [
            piece.offset for piece in pieces
        ] == offsets and n_words <= RULE.block_words
        partial_block_counts[source] += n_words < RULE.block_words
    assert max(partial_block_counts.values()) == 1

    shard_sizes = Counter(shard for shard, _ in blocks)
    expected_shards = range(ceil(len(blocks) / RULE.max_shard_blocks))
    assert blocks.keys() == {
        (shard, slot) for shard in expected_shards for slot in range(shard_sizes[shard])
    }
    assert len(shard_sizes) == len(expected_shards) > RULE.min_shards
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    source_order = [blocks[0, slot][0].source for slot in range(shard_sizes[0])]
    assert (
        sum(a != b for a, b in zip(source_order, source_order[1:]))
        > len(source_order) / 2
    )


def test_written_shards_are_sorted_and_preserve_text(spark, mix, tmp_path):
    mix.write(table(spark, ROWS), f"{tmp_path}/mix")
    pieces = []
    for shard_dir in tmp_path.glob("mix/shard=*"):
        shard = pq.read_table(shard_dir).to_pylist()
        assert shard == sorted(
            shard, key=lambda piece: (piece["slot"], piece["offset"])
        )
        pieces += shard
    assert len(pieces) == mix.pieces.count()
    assert all(count_words(piece["text"]) == piece["length"] for piece in pieces)

    text_by_doc_epoch = defaultdict(str)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        text_by_doc_epoch[piece["doc_id"], piece["epoch"]] += piece["text"]
    texts = {doc_id: text for doc_id, text, _ in ROWS if doc_id not in (None, 905, 906)}
    truncated_keys = [
        key
        for key, text in text_by_doc_epoch.items()
        if texts.get(key[0], text) != text
    ]
    assert all(
        texts[key[0]].startswith(text_by_doc_epoch[key]) for key in truncated_keys
    )
    assert len(truncated_keys) <= len(SOURCES)


@pytest.mark.usefixtures("as_if_large")
def test_plan_is_independent_of_row_order_and_partitioning(spark, mix):
    reordered_mix = Mix.plan(
        table(spark, ROWS[::-1]).repartition(5), round_robin_weights([3, 1, 2]), RULE
    )
    assert sorted_tuples(reordered_mix.pieces) == sorted_tuples(mix.pieces)


def test_excludes_sources_without_positive_weight_even_when_under_budget(spark):
    rows = [
        (n, "a b c d", source) for n, source in enumerate(["a", "b", "c", "d", None])
    ]
    weight = weights_by_name({"a": -1.0, "b": float("nan"), None: 0.25})
    usage = Mix.plan(
        table(spark, rows), weight, MixConfig(max_epochs=2.6, min_shards=1)
    ).usage()
    expected = [*((n, 0.0, 0) for n in range(4)), (4, 10.4, 10)]
    assert_same_rows(usage.select("doc_id", "target", "taken"), expected)


def test_empty_input_returns_empty_mix(spark):
    empty_mix = Mix.plan(table(spark, []), lit(1), MixConfig(min_shards=2))
    assert empty_mix.usage().isEmpty() and empty_mix.texts(table(spark, [])).isEmpty()
