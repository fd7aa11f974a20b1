"""Document likelihood under a unigram subword model, marginalised over all segmentations.

Pieces never span word boundaries, so a document's lattice is the concatenation of its word
lattices, and its probability is the product of the word probabilities. The forward algorithm
therefore runs once per distinct word in the corpus, and the scores are joined back and summed.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, when, xxhash64, zeroifnull
from sentencepiece import SentencePieceProcessor

from locusflow.llm.batches import split_batches_by_bytes, to_utf8_bytes
from locusflow.llm.lattice import Lattice, Trie
from locusflow.llm.ngrams import hash_words
from locusflow.llm.weights import NgramOccurrences, sum_weights
from locusflow.storage.scratch import stage, workspace

# The end-of-text token is represented by the empty word, which maps to the empty piece.
END_TOKEN = b""
_LATTICE_BYTES = 1 << 16
_COUNTING_BYTES = 16 << 20


@dataclass(frozen=True)
class UnigramModel:
    """Distinct pieces and their probabilities, including ``END_TOKEN`` and every single byte."""

    pieces: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> "UnigramModel":
        """Normalise positive weights. ``END_TOKEN`` and missing bytes default to the minimum."""
        required_pieces = [END_TOKEN, *(bytes([value]) for value in range(256))]
        all_weights = (
            dict.fromkeys(required_pieces, min(weights.values(), default=1.0)) | weights
        )
        values = np.array(list(all_weights.values()), float)
        return cls(list(all_weights), values / values.sum())

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Build a model from the pieces and scores in a SentencePiece model file.

        Unigram scores are log probabilities and are used directly. BPE scores are integers that
        only rank the pieces, so they are converted to weights using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        ids.sort(key=processor.get_score, reverse=True)
        scores = np.array([processor.get_score(i) for i in ids])
        are_ranks = np.array_equal(scores, scores.round())
        weights = Counter()
        for i, weight in zip(
            ids, 1 / np.arange(1, len(ids) + 1) if are_ranks else np.exp(scores)
        ):
            weights[processor.id_to_piece(i).replace("▁", " ").encode()] += weight
        return cls.from_weights(dict(weights))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, limit=_COUNTING_BYTES):
        is_train_doc = ~batch["held_out"].to_numpy(zero_copy_only=False)
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(batch["text"].fill_null(""))
        )
        words = word_lists.flatten().dictionary_encode()
        codes = words.indices.to_numpy()
        distinct_words = words.dictionary
        is_train_word = np.repeat(is_train_doc, word_lists.value_lengths().to_numpy())
        columns = {
            "word": distinct_words,
            "frequency": np.bincount(codes, minlength=len(distinct_words)),
            "trained": np.bincount(codes[is_train_word], minlength=len(distinct_words)),
        }
        word_counts = pa.record_batch(columns).filter(pc.not_equal(distinct_words, ""))
        yield word_counts
        yield pa.record_batch(
            [[END_TOKEN], [len(batch)], [is_train_doc.sum()]], schema=word_counts.schema
        )


def _compute_expected_counts(
    pieces: list[bytes], probabilities: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = Trie(pieces)
    log_probs = np.log(probabilities)
    expected_counts = np.zeros(len(pieces))
    for batch in split_batches_by_bytes(batches, ["word"], _LATTICE_BYTES):
        lattice = Lattice(trie, to_utf8_bytes(batch["word"]))
        expected_counts += lattice.expected_counts(
            log_probs, batch["trained"].to_numpy()
        )
    nonzero_ids = np.flatnonzero(expected_counts)
    yield pa.record_batch(
        {"piece": nonzero_ids, "expected": expected_counts[nonzero_ids]}
    )


def _score_words(
    pieces: list[bytes], probabilities: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = Trie(pieces)
    log_probs = np.log(probabilities)
    end_log_prob = log_probs[pieces.index(END_TOKEN)]
    for batch in split_batches_by_bytes(batches, ["word"], _LATTICE_BYTES):
        marginals = Lattice(trie, to_utf8_bytes(batch["word"])).log_marginals(log_probs)
        marginals[pc.binary_length(batch["word"]).to_numpy() == 0] = end_log_prob
        yield batch.append_column("score", pa.array(marginals / np.log(10)))


def _extract_tokens(batch: pa.RecordBatch) -> NgramOccurrences:
    keys, sizes = hash_words(
        [[*text.lower().split(), END_TOKEN] for text in to_utf8_bytes(batch["text"])]
    )
    return NgramOccurrences(
        keys, np.repeat(np.arange(len(batch)), sizes), {"n_tokens": sizes}
    )


def _fit_piece_probabilities(
    model: UnigramModel, word_counts: DataFrame, n_train_docs: int, passes: int
) -> np.ndarray:
    """Fit piece probabilities with ``passes`` iterations of expectation-maximisation (EM).

    The model's probabilities serve as both the initial values and a prior worth one pseudo-count
    per piece, so no text gets zero probability. Each pass collects one value per piece to the
    driver.
    """
    train_words = word_counts.filter("trained > 0 AND word != ''").select(
        "word", "trained"
    )
    probabilities = model.probabilities
    for _ in range(passes):
        e_step = partial(_compute_expected_counts, model.pieces, probabilities)
        partition_counts = train_words.mapInArrow(e_step, "piece long, expected double")
        totals = (
            partition_counts.groupBy("piece")
            .agg(F.sum("expected").alias("expected"))
            .toArrow()
        )
        counts = model.probabilities * len(model.pieces)
        counts[totals["piece"].to_numpy()] += totals["expected"].to_numpy()
        counts[model.pieces.index(END_TOKEN)] += n_train_docs
        probabilities = counts / counts.sum()
    return probabilities


def score_documents(
    docs: DataFrame,
    model: UnigramModel,
    held_out: Column | None = None,
    passes: int = 2,
) -> DataFrame:
    """Return one row per input row, with the log10 probability of its full text as ``score``.

    Text is split on ASCII whitespace with A-Z lowercased, and an end-of-text token is appended.
    Null or blank text has only that token. The vocabulary is fixed, but its probabilities are refit
    for ``passes`` EM iterations on all documents where ``held_out`` is not true. With 0 passes, the
    model is used unchanged.

    ``base_score`` is the log10 probability under add-one smoothed word frequencies from the same
    training documents. The other columns are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training) and ``train_tokens``. Duplicate rows are counted each time they occur,
    and texts and words are never truncated. Extra input columns are ignored, and empty input
    returns no rows.
    """
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(
        col("doc_id").cast("long"), is_held_out.alias("held_out"), "text"
    )
    with workspace(docs.sparkSession) as materialize:
        word_counts = materialize(
            texts.drop("doc_id")
            .mapInArrow(_count_words, "word string, frequency long, trained long")
            .groupBy("word")
            .agg(
                F.sum("frequency").alias("frequency"), F.sum("trained").alias("trained")
            )
        )
        train_tokens, distinct_tokens, n_train_docs = word_counts.agg(
            zeroifnull(F.sum("trained")),
            count_if(col("trained") > 0),
            zeroifnull(F.sum(when(col("word") == "", col("trained")))),
        ).first()
        score_fn = partial(
            _score_words,
            model.pieces,
            _fit_piece_probabilities(model, word_counts, n_train_docs, passes),
        )
        weights = stage(
            word_counts.mapInArrow(
                score_fn, f"{word_counts.schema.toDDL()}, score double"
            ).select(
                xxhash64("word").alias("key"),
                "frequency",
                (col("trained") > 0).cast("double").alias("known"),
                log10(col("trained") + 1).alias("log_count"),
                "score",
            )
        )

    log_total = float(np.log10(train_tokens + distinct_tokens + 1))
    return sum_weights(texts, _extract_tokens, weights).select(
        "doc_id",
        "held_out",
        "n_tokens",
        col("known").cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("log_count") - col("n_tokens") * log_total).alias("base_score"),
        "score",
    )
