import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from locusflow.llm import packing, tokens
from locusflow.llm.corpus import resolve_tokenizer_path
from locusflow.llm.jobs import training_vocabulary
from locusflow.llm.packing import (
    ID_TYPE,
    solve_subset_sum,
    pack,
    assign_pieces_to_sequences,
    plan_sequences,
)
from locusflow.llm.tokens import Encoder, Vocabulary
from tests.llm.support import EDGE_CASE_ROWS, make_documents, random_text
from tests.support import (
    LARGE_DATA_OPTIONS,
    assert_same_rows,
    get_executed_plan,
    session_options,
)

LENGTH_COUNTS = st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4)
FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
    "\u0301",
    "'s",
    "Σ",
    "the",
    "<|endoftext|>",
    ".",
    ",",
]


def packed_length(pattern):
    return sum(length * count for length, count in pattern.items())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(training_vocabulary().definition)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(training_vocabulary())


@given(LENGTH_COUNTS, st.integers(0, 60))
def test_subset_sum_matches_brute_force(length_counts, capacity):
    candidates = product(*(range(count + 1) for count in length_counts.values()))
    sums = (packed_length(dict(zip(length_counts, counts))) for counts in candidates)
    solution = solve_subset_sum(length_counts, capacity)
    assert solution <= Counter(length_counts)
    assert packed_length(solution) == max(total for total in sums if total <= capacity)


@given(st.dictionaries(st.integers(1, 30), st.integers(0, 10**12)))
def test_plan_uses_each_piece_once_with_bounded_pattern_count(length_counts):
    plan = list(plan_sequences(length_counts, 30))
    used_counts = Counter()
    for pattern, repeats in plan:
        assert packed_length(pattern) <= 30
        used_counts += Counter(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert used_counts == +Counter(length_counts) and len(plan) <= 5 * len(
        length_counts
    )


@settings(deadline=None)
@given(LENGTH_COUNTS)
def test_each_sequence_is_optimal_fill_containing_longest_remaining_piece(
    length_counts,
):
    remaining = +Counter(length_counts)
    for pattern, repeats in plan_sequences(length_counts, 40):
        for _ in range(repeats):
            candidates = (
                dict(zip(remaining, c))
                for c in product(*(range(n + 1) for n in remaining.values()))
            )
            sums = (
                packed_length(candidate)
                for candidate in candidates
                if candidate[max(remaining)]
            )
            assert pattern <= remaining and pattern[max(remaining)]
            assert packed_length(pattern) == max(total for total in sums if total <= 40)
            remaining -= pattern
    assert not remaining


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
    )
)
def test_wordwise_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 40)
        ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_wordwise_encoding_matches_full_text_for_all_latin_characters(
    tokenizer, encoder
):
    text = " ".join(
        f"{c} {c}a A{c} é{c}É a.{c} a{c}{c}!" for c in map(chr, range(0x250))
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids


def test_wordwise_mode_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary.from_file(resolve_tokenizer_path("byte_bpe_50k.json"), wordwise=True)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("file", "wordwise"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_packs_each_token_once_with_low_padding(spark, file, wordwise):
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path(f"{file}.json"), wordwise)
    rows = [*((n, random_text(n, n % 97)) for n in range(300)), *EDGE_CASE_ROWS]
    sequences = pack(
        make_documents(spark, rows), vocabulary, 256, end_id=1, pad_id=70_000
    ).collect()

    pieces = []
    for row in sequences:
        ids = np.frombuffer(row.ids, ID_TYPE).tolist()
        assert row.offsets[0] == 0 and ids[row.n_tokens :] == [70_000] * (
            256 - row.n_tokens
        )
        spans = zip(row.offsets, [*row.offsets[1:], row.n_tokens])
        pieces += zip(row.doc_ids, row.starts, (ids[start:end] for start, end in spans))
    reference_tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoded_docs = [
        (i, [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for i, text in rows
    ]
    expected = [
        (i, start, ids[start : start + 256])
        for i, ids in encoded_docs
        for start in range(0, len(ids), 256)
    ]
    assert_same_rows(pieces, expected)
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert sum(row.n_tokens for row in sequences) > 0.99 * 256 * len(sequences)


def test_equal_length_pieces_fill_sequences_evenly(spark):
    pieces = spark.range(3000).selectExpr("id AS doc_id", "0L AS start", "3L AS length")
    assignments = assign_pieces_to_sequences(pieces, 10).select("sequence_id", "offset")
    assert_same_rows(assignments, product(range(1000), (0, 3, 6)))


def test_non_broadcast_assignment_matches_broadcast_without_shuffling_pieces(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "_PIECES_PER_BLOCK", 64)
    pieces = spark.range(0, 3000, numPartitions=7).selectExpr(
        "id AS doc_id",
        "0L AS start",
        "if(id % 3 = 0, 5, id % 17 + 1) AS length",
        "-id AS block",
        "string(id) AS places",
    )
    broadcast_rows = assign_pieces_to_sequences(pieces, 20).collect()
    with session_options(spark, LARGE_DATA_OPTIONS):
        assigned_df = assign_pieces_to_sequences(pieces, 20)
        [shuffled_cols] = re.findall(
            r"Exchange .*?FileScan parquet \[(.*?)\]",
            get_executed_plan(assigned_df),
            re.S,
        )
        assert re.findall(r"(\w+)#", shuffled_cols) == ["block", "places"]
        assert_same_rows(assigned_df, broadcast_rows)
        assert_same_rows(assigned_df.select(pieces.columns), pieces)

    end_offsets = Counter()
    for piece in sorted(broadcast_rows, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) == 20


def test_rejects_piece_longer_than_sequence():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        list(plan_sequences({9: 1}, 8))


@pytest.mark.parametrize("max_words", [0, 50])
def test_word_cache_eviction_does_not_change_token_ids(monkeypatch, max_words):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", max_words)
    encoder = Encoder(training_vocabulary())
    for text in [
        *(random_text(n % 4, 80) for n in range(8)),
        "",
        None,
        random_text(0, 80),
    ]:
        ids, _ = encoder.encode(pa.array([text], pa.string()))
        assert ids.tobytes() == encoder.ids_of_text(text or "")


def test_empty_input_returns_no_sequences(spark):
    assert pack(make_documents(spark, []), training_vocabulary()).isEmpty()
