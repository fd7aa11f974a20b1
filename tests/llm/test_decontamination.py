import math
import random
import re
from fractions import Fraction

import pytest

from locusflow.functions.literals import create_local_dataframe
from locusflow.llm import decontamination
from locusflow.llm.decontamination import (
    OverlapConfig,
    benchmark_overlap,
    drop_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    make_documents,
    random_text,
)
from tests.support import assert_same_rows


def items(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_overlap(doc_id, text, benchmark, config):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in benchmark:
        item = split_words(item)
        size = min(len(item), config.window_words)
        width = min(size, config.shingle_words)
        for window in (item[i : i + size] for i in range(len(item) - size + 1) if size):
            shingles = [window[i : i + width] for i in range(size - width + 1)]
            for start in range(len(words) - size + 1):
                if config.min_containment == 1:
                    is_match = words[start : start + size] == window
                else:
                    n_shared = sum(
                        words[start + i :][:width] == s for i, s in enumerate(shingles)
                    )
                    is_match = n_shared >= math.ceil(
                        config.min_containment * len(shingles)
                    )
                if is_match:
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
    contaminated = bool(hit_positions) and len(
        hit_positions
    ) >= config.min_hit_share * len(words)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
        contaminated,
    )


def assert_equals_brute_force(spark, rows, benchmark, config):
    result = benchmark_overlap(
        make_documents(spark, rows), items(spark, benchmark), config
    ).collect()
    actual = [
        (*r[:3], [pos for span in r.spans for pos in range(*span)], *r[4:])
        for r in result
    ]
    assert_same_rows(
        actual, [reference_overlap(*row, benchmark, config) for row in rows]
    )
    assert {row.contaminated for row in result} == {True, False}


def test_overlap_matches_brute_force_on_injected_passages_and_edge_cases(spark):
    question = random_text("question", 20).split()
    benchmark = [
        (1, " ".join(question)),
        (1, " ".join(question)),
        (10, " ".join(question[5:18])),
        (2, "Straße, ΣΟΦΟΣ"),
        (3, "ONE!"),
        (None, "nul byte endoftext it"),
        (4, None),
        (5, "?!"),
    ]
    rows = [
        (1, "_, ".join(question).title()),
        (2, " ".join(question[:12])),
        (3, " ".join(question[12:])),
        (4, f"{random_text(4, 247)} {' '.join(question[:13])}"),
        (5, f"{' '.join(question[-13:])} {random_text(5, 248)}"),
        (6, " ".join([*question[:10], "x", *question[11:]])),
        (7, " ".join([*question, *question, "gap", *question[2:16]])),
        *EDGE_CASE_ROWS,
    ]
    assert_equals_brute_force(spark, rows, benchmark, OverlapConfig())


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "rule", [OverlapConfig(5, 2), OverlapConfig(8, 2, Fraction(2, 3))]
)
def test_overlap_matches_brute_force_on_small_vocabulary_texts(spark, rule):
    rng = random.Random(3)

    def generate_text(min_words, max_words):
        return " ".join(
            rng.choices("abcde", [9, 4, 3, 2, 1], k=rng.randint(min_words, max_words))
        )

    benchmark = [(n, generate_text(4, 14)) for n in range(12)]
    assert_equals_brute_force(
        spark, [(n, generate_text(0, 40)) for n in range(150)], benchmark, rule
    )


def test_item_sets_with_shared_preamble_are_deduplicated_across_documents(
    spark, monkeypatch
):
    preambles = [random_text("one preamble", 20), random_text("another", 20)]
    benchmark = [
        (n, f"{preambles[n < 10]} word{n % 3} {random_text(n, 15)}") for n in range(30)
    ]
    rows = [
        *benchmark,
        *((n, f"{random_text(n, 5)} {preambles[0]}") for n in range(30, 40)),
    ]
    rows += [
        (40, " ".join(preambles)),
        (41, f"{preambles[0]} {random_text(3, 15)}"),
        (42, "clean"),
    ]

    set_sizes = []
    original_find_item_sets = decontamination.find_item_sets

    def record_set_sizes(*args):
        owners, item_sets = original_find_item_sets(*args)
        set_sizes.extend(len(row.item_ids) for row in item_sets.collect())
        return owners, item_sets

    monkeypatch.setattr(decontamination, "find_item_sets", record_set_sizes)
    assert_equals_brute_force(spark, rows, benchmark, OverlapConfig())
    assert sorted(set_sizes) == [10, 20, 21, 30]


def test_prefix_filter_selects_only_rarest_shingle_per_window(spark):
    docs = make_documents(spark, [(1, "a b c d e"), (2, "a b c x c d e"), (3, "a b c")])
    windows = decontamination._build_item_windows(
        items(spark, [(1, "a b c d e")]), OverlapConfig()
    )
    assert [
        row.offset
        for row in decontamination._select_prefix_shingles(
            docs, windows, OverlapConfig()
        ).collect()
    ] == [1]


def test_drops_contaminated_rows_and_preserves_columns(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs,
        items(spark, [(1, random_text("one id", 20)), (2, random_text("no id", 20))]),
    )
    dropped_texts = {random_text("one id", 30), random_text("no id", 30)}
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row[1] not in dropped_texts],
    )
    assert_preserves_columns(clean_df, docs)


def test_overlap_handles_empty_tables(spark):
    result = benchmark_overlap(make_documents(spark, [(1, "a b")]), items(spark, []))
    assert_same_rows(result, [(1, 2, 0, [], [], False)])
    assert benchmark_overlap(
        make_documents(spark, []), items(spark, [(1, "a b")])
    ).isEmpty()
