import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from locusflow.llm import weights
from locusflow.llm.corpus import resolve_tokenizer_path
from locusflow.llm.lattice import Lattice, Trie
from locusflow.llm.likelihood import END_TOKEN, UnigramModel, score_documents
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support import assert_same_rows

MODEL = UnigramModel.from_weights(
    {
        b" a": 90,
        b"ab": 70,
        b"b": 50,
        b" ab": 30,
        b"ba": 20,
        b"aba": 9,
        "é".encode(): 5,
        b"a": 1,
    }
)
PROBABILITIES = dict(zip(MODEL.pieces, MODEL.probabilities))


def segmentations(text, probabilities):
    """Yield every segmentation of the text into vocabulary pieces, with its probability."""
    if not text:
        yield (), 1.0
    for end in range(1, len(text) + 1):
        if text[:end] in probabilities:
            for rest, prob in segmentations(text[end:], probabilities):
                yield (text[:end], *rest), probabilities[text[:end]] * prob


def marginal(text, probabilities):
    return sum(prob for _, prob in segmentations(text, probabilities))


def expected_uses(texts, probabilities):
    piece_counts = Counter()
    for text in texts:
        total = marginal(text, probabilities)
        for pieces, prob in segmentations(text, probabilities):
            for piece in pieces:
                piece_counts[piece] += prob / total
    return piece_counts


def normalize_text(text):
    return b"".join(b" " + word for word in (text or "").encode().lower().split())


@settings(deadline=None)
@given(
    st.lists(
        st.text("abéz", min_size=1, max_size=7).map(str.encode), min_size=1, max_size=5
    )
)
def test_forward_backward_matches_sum_over_all_segmentations(words):
    lattice = Lattice(Trie(MODEL.pieces), words)
    log_probs = np.log(MODEL.probabilities)
    texts = [b" " + word for word in words]
    marginals = [math.log(marginal(text, PROBABILITIES)) for text in texts]
    assert lattice.log_marginals(log_probs) == pytest.approx(marginals)
    reference_counts = expected_uses(texts * 3, PROBABILITIES)
    counts = lattice.expected_counts(log_probs, np.full(len(words), 3))
    assert counts == pytest.approx([reference_counts[piece] for piece in MODEL.pieces])


def log_marginal(text):
    """Compute the log marginal probability in a single forward pass, without chunking the text."""
    log_alphas = [0.0]
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(end - 3, 0), end)
            if text[start:end] in PROBABILITIES
        ]
        terms = [
            log_alphas[start] + math.log(PROBABILITIES[text[start:end]])
            for start in starts
        ]
        log_alphas.append(np.logaddexp.reduce(terms))
    return log_alphas[-1]


def test_chunking_long_words_preserves_scores():
    random_word = "".join(
        np.random.default_rng(0).choice(list("abéz"), 20_000)
    ).encode()
    words = [random_word, END_TOKEN, b"ab" * 1500, b"z" * 3000]
    counts = np.array([1, 2, 3, 4])
    lattice = Lattice(Trie(MODEL.pieces), words)
    log_probs = np.log(MODEL.probabilities)
    marginals = [log_marginal(b" " + word) for word in words]
    assert lattice.log_marginals(log_probs) == pytest.approx(marginals, rel=1e-10)
    covered_bytes = lattice.expected_counts(log_probs, counts) @ [
        len(piece) for piece in MODEL.pieces
    ]
    assert covered_bytes == pytest.approx(counts @ [len(word) + 1 for word in words])


def test_million_byte_word_marginal_is_product_of_chunk_marginals():
    lattice = Lattice(Trie(MODEL.pieces), [b"zaba" * 250_000])
    expected = log_marginal(b" ") + 250_000 * math.log(marginal(b"zaba", PROBABILITIES))
    assert lattice.log_marginals(np.log(MODEL.probabilities)) == pytest.approx(
        [expected]
    )


@pytest.mark.parametrize("passes", [0, 2])
def test_scores_match_brute_force_on_full_texts(spark, passes):
    rows = [(1, "aba AB"), (2, "ab\né  ba"), (3, None), (4, "abab z"), (5, "bb aba")]
    train_texts = [normalize_text(text) for doc_id, text in rows if doc_id < 4]
    probabilities = PROBABILITIES
    for _ in range(passes):
        piece_counts = expected_uses(train_texts, probabilities) + Counter(
            {END_TOKEN: len(train_texts)}
        )
        piece_counts += Counter(
            {piece: p * len(PROBABILITIES) for piece, p in PROBABILITIES.items()}
        )
        probabilities = {
            piece: count / piece_counts.total() for piece, count in piece_counts.items()
        }
    scored = score_documents(
        make_documents(spark, rows), MODEL, col("doc_id") >= 4, passes
    )
    likelihoods = {
        i: marginal(normalize_text(text), probabilities) * probabilities[END_TOKEN]
        for i, text in rows
    }
    assert_same_rows(
        scored.select("doc_id", "score"),
        [(i, math.log10(p)) for i, p in likelihoods.items()],
    )


@pytest.mark.parametrize("copied_keys", [0, 50])
def test_edge_case_scores_are_independent_of_broadcast_key_limit(
    spark, monkeypatch, copied_keys
):
    monkeypatch.setattr(weights, "MAX_COPIED_KEYS", copied_keys)
    monkeypatch.setattr(weights, "_KEYS_PER_SHARD", 30_000)
    tokenized_docs = [
        [*normalize_text(text).split(), END_TOKEN] for _, text in EDGE_CASE_ROWS
    ]
    held_out = [doc_id in (904, 906) for doc_id, _ in EDGE_CASE_ROWS]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    words = sorted(
        {token for tokens in tokenized_docs for token in tokens} - {END_TOKEN}
    )
    log_probs = Lattice(Trie(MODEL.pieces), words).log_marginals(
        np.log(MODEL.probabilities)
    )
    scores = dict(zip(words, log_probs / math.log(10))) | {
        END_TOKEN: math.log10(PROBABILITIES[END_TOKEN])
    }
    total = counts.total()
    expected = [
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
            float(sum(scores[token] for token in tokens)),
        )
        for (doc_id, _), tokens, is_held_out in zip(
            EDGE_CASE_ROWS, tokenized_docs, held_out
        )
    ]
    scored = score_documents(
        make_documents(spark, EDGE_CASE_ROWS), MODEL, col("doc_id").isin(904, 906), 0
    )
    assert_same_rows(scored, expected)


def test_uses_initial_model_when_training_set_is_empty(spark):
    [row] = score_documents(
        make_documents(spark, [(1, "ab")]), MODEL, lit(True)
    ).collect()
    assert (row.train_tokens, row.n_known, row.base_score) == (0, 0, 0)
    assert 10**row.score == pytest.approx(
        marginal(b" ab", PROBABILITIES) * PROBABILITIES[END_TOKEN]
    )
    assert score_documents(make_documents(spark, []), MODEL).isEmpty()


def test_from_sentencepiece_converts_ranks_to_probabilities():
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    probabilities = dict(zip(model.pieces, model.probabilities))
    assert len(probabilities) == len(model.pieces) > 31_000
    assert sum(probabilities.values()) == pytest.approx(1)
    assert (
        probabilities[b" the"]
        > 100 * probabilities[b" Harbor"]
        > probabilities[b"\xff"]
        > 0
    )
