import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locusflow.llm.lines import (
    EditDistanceConfig,
    drop_duplicate_lines,
    variant_keys,
    is_within_edit_distance,
)
from locusflow.llm.ngrams import hash_strings
from tests.llm.support import EDGE_CASE_ROWS, assert_preserves_columns, make_documents
from tests.support import assert_same_rows

LINES = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=9)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_symbol in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_symbol in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_symbol != right_symbol),
                )
            )
    return row[-1]


def apply_random_edits(rng, symbols, n_edits, alphabet):
    symbols = list(symbols)
    for _ in range(n_edits):
        pos = rng.randint(0, len(symbols))
        symbols[pos : pos + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return symbols


def reference_dedup(rows, config):
    def is_duplicate(line, earlier):
        meets_min_length = min(len(line), len(earlier)) >= config.min_symbols
        return line == earlier or (
            meets_min_length and levenshtein(line, earlier) <= config.max_edits
        )

    seen = []
    for doc_id, text in sorted(rows):
        kept_lines, n_seen_before = [], len(seen)
        for line in text.split("\n"):
            symbols = line.split() if config.unit == "word" else line.strip()
            if not symbols or not any(
                is_duplicate(symbols, earlier) for earlier in seen
            ):
                kept_lines.append(line)
            seen += [symbols] * bool(symbols)
        yield doc_id, "\n".join(kept_lines), len(seen) - n_seen_before, text.count(
            "\n"
        ) + 1 - len(kept_lines)


@settings(deadline=None, max_examples=300)
@given(LINES, LINES, st.integers(1, 3))
def test_lines_share_variant_key_iff_within_edit_distance(left, right, max_edits):
    left_keys, right_keys = (
        np.concatenate([*variant_keys(hash_strings(s), max_edits)])
        for s in (left, right)
    )
    is_close = levenshtein(left, right) <= max_edits
    assert (
        np.isin(left_keys, right_keys).any()
        == is_within_edit_distance(left, right, max_edits)
        == is_close
    )


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_near_duplicate_lines_always_share_segment_key(edits):
    rng = random.Random(edits)
    config = EditDistanceConfig(edits, min_symbols=0)
    alphabet = [b"%d" % number for number in range(1000)]
    for _ in range(3000):
        line = rng.choices(alphabet, k=rng.randint(1, 25))
        edited_line = apply_random_edits(rng, line, edits, alphabet)
        assert set(config.segment_keys(line)) & set(config.segment_keys(edited_line))


@pytest.mark.parametrize(
    "bound",
    [
        EditDistanceConfig(),
        EditDistanceConfig(0),
        EditDistanceConfig(2, "character", 6),
    ],
    ids=["word", "exact", "char"],
)
def test_dedup_matches_brute_force_on_random_lines(spark, bound):
    rng, alphabet = random.Random(4), "abcdéf😀"
    base_lines = [rng.choices(alphabet, k=rng.randint(0, 12)) for _ in range(25)]
    separator = " " if bound.unit == "word" else ""

    def generate_line():
        symbols = apply_random_edits(
            rng, rng.choice(base_lines), rng.randint(0, 4), alphabet
        )
        return separator.join(symbols) + rng.choice(["", "", " \r"])

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(5)))
        for doc_id in rng.sample(range(99), 40)
    ]
    result = drop_duplicate_lines(make_documents(spark, rows), bound)
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "n_removed"),
        reference_dedup(rows, bound),
    )


@pytest.mark.usefixtures("as_if_large")
def test_keeps_only_first_of_many_templated_lines(spark):
    rows = [(n, f"posted by user{n} in the forum\nown{n}") for n in range(3000)]
    result = drop_duplicate_lines(make_documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(result, [rows[0], *((n, f"own{n}") for n in range(1, 3000))])


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (None, "One\nTwo")])
    result = drop_duplicate_lines(docs)
    assert_same_rows(result.select("doc_id", "text"), [*EDGE_CASE_ROWS, (None, "Two")])
    assert_preserves_columns(result, docs)


def test_empty_input_returns_empty_result(spark):
    assert drop_duplicate_lines(make_documents(spark, [])).isEmpty()
