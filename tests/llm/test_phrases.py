import tracemalloc
from itertools import count, groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locusflow.functions.literals import create_local_dataframe
from locusflow.llm.phrases import (
    fingerprint_texts,
    compute_fingerprints,
    jaccard_similarity,
    parse_phrases,
    parse_phrases_streaming,
    build_phrase_table,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents, random_text
from tests.support import assert_same_rows


def phrases_of(text, min_length=2):
    """Return the set of (start, length, hash) tuples for the phrases in the text."""
    levels = parse_phrases([text], min_length)
    return {
        row
        for level in levels
        for row in zip(*(column.tolist() for column in level[1:]))
    }


def splitmix64_mix(x):
    """Apply the SplitMix64 finaliser."""
    x %= 2**64
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    x = (x ^ x >> 27) * 0x94D049BB133111EB % 2**64
    return x ^ x >> 31


def reference_parse(text, min_length):
    """Return (level, start, length, hash) for every phrase, using a non-vectorised parser."""
    weights = [splitmix64_mix(n) | 1 for n in range(1, 21)]

    def reduce_label(label, previous):
        bit = next(bit for bit in range(64) if (label ^ previous) >> bit & 1)
        return 2 * bit + (label >> bit & 1)

    def split_at_local_maxima(phrases):
        labels = [digest for *_, digest in phrases]
        for _ in range(4):
            labels = list(map(reduce_label, labels, [labels[0] ^ 1, *labels]))
        maxima = [
            i
            for i in range(2, len(labels) - 1)
            if labels[i - 1] < labels[i] > labels[i + 1]
        ]
        return [
            phrases[start:end] for start, end in pairwise([0, *maxima, len(phrases)])
        ]

    def merge(parts, is_run):
        digests = [digest for *_, digest in parts]
        run_digest = digests[0] * weights[-1] + len(digests) * weights[-2]
        digest = (
            run_digest
            if is_run
            else sum((digest + 1) * w for digest, w in zip(digests, weights))
        )
        return parts[0][0], sum(part[1] for part in parts), splitmix64_mix(digest)

    result, phrases = set(), [
        (pos, 1, ord(character)) for pos, character in enumerate(text)
    ]
    new_phrases = phrases
    for level in count():
        eligible = (
            phrase for phrase in new_phrases if phrase[1] >= min(min_length, len(text))
        )
        result |= {
            (level, start, length, splitmix64_mix(~digest))
            for start, length, digest in eligible
        }
        if len(phrases) <= 1:
            return result
        runs = [list(run) for _, run in groupby(phrases, lambda phrase: phrase[2])]
        groups = split_at_local_maxima(phrases) if level % 2 else runs
        phrases = [
            merge(parts, level % 2 == 0) if len(parts) > 1 else parts[0]
            for parts in groups
        ]
        new_phrases = [
            phrase for phrase, parts in zip(phrases, groups) if len(parts) > 1
        ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.text("abcé😀", max_size=9), st.integers(1, 12)), max_size=12),
    st.sampled_from([1, 2, 7, 50, 10_000]),
)
def test_streaming_parse_matches_reference_for_any_chunk_size(repeats, chunk_size):
    texts = [
        "abc",
        "".join(unit * times for unit, times in repeats),
        random_text(len(repeats), 9),
    ]
    actual = [set() for _ in texts]
    for level, phrases in parse_phrases_streaming(texts, 4, chunk_size):
        for text_index, *phrase in zip(*(column.tolist() for column in phrases)):
            actual[text_index].add((level, *phrase))
    assert actual == [reference_parse(text, 4) for text in texts]


def test_long_text_fingerprint_matches_full_parse_with_bounded_memory():
    text = "".join(f"{n * n:x} " for n in range(400_000))
    levels = list(parse_phrases([text], 8))
    min_hashes = sorted(
        {digest >> 32 for level in levels for digest in level.name.tolist()}
    )[:64]
    expected = "-".join(
        [f"{levels[-1].name[0]:016x}", *(f"{digest:08x}" for digest in min_hashes)]
    )
    tracemalloc.start()
    try:
        assert compute_fingerprints([text]) == [expected]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 40e6 and len(text) > 4e6


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é😀", max_size=60), max_size=6))
def test_fingerprints_are_batch_independent_and_unique_per_text(texts):
    batched = compute_fingerprints(texts)
    assert batched == [compute_fingerprints([text])[0] for text in texts]
    assert len(set(batched)) == len(set(texts))


@settings(deadline=None)
@given(st.text("abc", max_size=300))
def test_equal_hashes_imply_equal_substrings(text):
    substring_by_hash = {}
    for start, length, digest in phrases_of(text):
        assert (
            substring_by_hash.setdefault(digest, text[start : start + length])
            == text[start : start + length]
        )
    assert not text or text in substring_by_hash.values()


@pytest.mark.parametrize("offset", [1, 2, 3, 17, 1000])
def test_interior_phrases_are_shift_invariant(offset):
    passage = random_text("passage", 1500)
    shifted = phrases_of(
        random_text("before", 999)[:offset] + passage + random_text("after", 99)
    )
    original = phrases_of(passage)
    missing = {
        (start, n)
        for start, n, digest in original
        if (start + offset, n, digest) not in shifted
    }
    assert len(original) > 4000 and len(missing) < 80
    assert all(min(start, len(passage) - start - n) <= 40 * n for start, n in missing)


@pytest.mark.parametrize(
    "text", ["a" * 10**5, "ab" * 10**5, "".join(map(chr, range(50_000)))]
)
def test_parse_depth_is_logarithmic_for_regular_texts(text):
    assert len(list(parse_phrases([text], 2))) <= 2 * len(text).bit_length()


def test_fingerprint_texts_handles_edge_cases_and_preserves_other_columns(spark):
    result = fingerprint_texts(make_documents(spark, EDGE_CASE_ROWS))
    expected = [
        (doc_id, *compute_fingerprints([text or ""]), "own meta.url")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(result.select("doc_id", "fingerprint", "`meta.url`"), expected)
    assert fingerprint_texts(make_documents(spark, [])).isEmpty()


def test_invalid_utf8_bytes_are_treated_as_replacement_characters(spark):
    # Deliberately malformed UTF-8.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert list(fingerprint_texts(malformed_df).first()) == compute_fingerprints(
        ["a\ufffdb"]
    )


def test_jaccard_similarity_approximates_exact_phrase_overlap(spark):
    text = random_text("text", 2000)
    other = random_text("other", 2000)
    pairs = [(text, text[:split] + other[split:]) for split in (0, 4000, 9000, 14_000)]
    pairs += [(text, text), ("", None), ("", "x"), (text[:90], text[:60])]
    pairs_df = create_local_dataframe(
        spark, ((n, *pair) for n, pair in enumerate(pairs)), "n int, a string, b string"
    )
    result = fingerprint_texts(pairs_df, {"a": "a", "b": "b"}).select(
        "n", jaccard_similarity("a", "b")
    )
    for n, estimate in result.collect():
        left, right = (
            {digest for *_, digest in phrases_of(side or "", 8)} for side in pairs[n]
        )
        exact = len(left & right) / len(left | right) if left | right else 1
        assert estimate == pytest.approx(exact, abs=0.15 if n < 4 else 0)


def test_phrase_table_finds_shared_passage(spark):
    passage = random_text("shared", 300)
    texts = {
        1: random_text(1, 200) + passage,
        2: passage + random_text(2, 77),
        3: random_text(3, 400),
        4: None,
    }
    occurrences = {}
    for row in build_phrase_table(make_documents(spark, texts.items())).collect():
        occurrences.setdefault(row.name, {})[row.doc_id] = texts[row.doc_id][
            row.start :
        ][: row.length]
    shared = [by_doc for by_doc in occurrences.values() if len(by_doc) > 1]
    assert all(by_doc.keys() == {1, 2} and by_doc[1] == by_doc[2] for by_doc in shared)
    assert sum(len(by_doc[1]) for by_doc in shared) > len(passage) / 2
