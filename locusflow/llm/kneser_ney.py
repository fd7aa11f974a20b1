"""Per-language interpolated modified Kneser-Ney n-gram models, stored as Spark tables.

With counts c, three discounts D per order, and h' for the context h without its first word,

    p(w | h) = (c(hw) - D(c(hw))) / c(h) + backoff(h) * p(w | h')

(Chen and Goodman, 1998). Below the highest order, c is the continuation count: the number of
distinct words that precede an n-gram. The language is the last part of the context to be dropped.
Its unigrams are interpolated in the same way with a *pooled* unigram model, whose counts are summed
over all languages. That model is in turn interpolated with a uniform distribution over the observed
tokens plus one unknown token. Languages with less training text therefore rely more on the pooled
model, and unseen languages fall back to it entirely.

The log probability decomposes into one term per observed context and one per observed n-gram
(Heafield et al., 2012). The model is thus a single weight table, and a text is scored by joining
its n-grams to that table and summing the weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    get,
    least,
    lit,
    log10,
    try_divide,
    when,
)

from locusflow.functions.literals import array_literal
from locusflow.llm.batches import (
    split_batches_by_bytes,
    positions_within_segments,
    to_utf8_bytes,
)
from locusflow.llm.model_files import load_model, save_model
from locusflow.llm.ngrams import hash_words, ngram_key_from_hashes, ngram_keys
from locusflow.llm.weights import NgramOccurrences, sum_weights
from locusflow.operators.joins import broadcast_if_small
from locusflow.storage.scratch import Materializer, stage, workspace

# Words are never empty and never contain a space, so these sentinels cannot collide with them.
_START, _END = b" ", b""
# Key of the empty n-gram with no language. With this value, a word's pooled key equals its hash.
_POOLED_ORDER = 0
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# A token is in a repetition loop if the phrase ending at it also ends at one of the previous few
# tokens. The short lookback window keeps the fraction of such tokens from growing with text length.
_LOOP_PHRASE_TOKENS = 3
_MAX_LOOP_DISTANCE = 16


def _hash_padded_tokens(
    batch: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    padding = [_START] * (order - 1)
    return hash_words(
        [[*padding, *text.split(), _END] for text in to_utf8_bytes(batch["text"])]
    )


def _emit_ngrams(
    words: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        hashes, sizes = _hash_padded_tokens(batch, len(words))
        starts = np.flatnonzero(positions_within_segments(sizes) >= len(words) - 1) - (
            len(words) - 1
        )
        languages = np.repeat(batch["language"].to_numpy(), sizes)
        columns = {
            name: hashes[starts + i].view(np.int64) for i, name in enumerate(words)
        }
        yield pa.record_batch({"language": languages[starts], **columns})


def _count_loop_tokens(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count each text's tokens in repetition loops, given the concatenated token hashes."""
    has_full_phrase = positions_within_segments(sizes) >= _LOOP_PHRASE_TOKENS - 1
    phrase_keys = ngram_keys(hashes, _LOOP_PHRASE_TOKENS)[-1, has_full_phrase]
    row_indices = np.repeat(np.arange(len(sizes)), sizes)[has_full_phrase]
    is_repeat = np.zeros(len(phrase_keys), bool)
    for lag in range(1, _MAX_LOOP_DISTANCE + 1):
        is_repeat[lag:] |= (phrase_keys[lag:] == phrase_keys[:-lag]) & (
            row_indices[lag:] == row_indices[:-lag]
        )
    return np.bincount(row_indices[is_repeat], minlength=len(sizes))


def _extract_ngrams(order: int, batch: pa.RecordBatch) -> NgramOccurrences:
    """Extract the n-grams and pooled unigram ending at each token, plus start-of-text contexts."""
    hashes, sizes = _hash_padded_tokens(batch, order)
    languages = np.repeat(batch["language"].to_numpy().view(np.uint64), sizes)
    keys = np.column_stack([*ngram_keys(hashes, order, languages), hashes])
    positions = positions_within_segments(sizes)
    key_mask = positions[:, None] >= [
        *np.maximum(np.arange(order), order - 2),
        order - 1,
    ]
    n_tokens = sizes - (order - 1)
    n_looped = _count_loop_tokens(hashes[positions >= order - 1], n_tokens)
    row_indices = np.repeat(np.arange(len(batch)), n_tokens * (order + 1) + order - 1)
    return NgramOccurrences(
        keys[key_mask], row_indices, {"n_tokens": n_tokens, "n_looped": n_looped}
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Return the three ``discounts`` and the distinct n-gram count per language for one order."""
    n = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    ratio = try_divide(n[1], n[1] + 2 * n[2])
    estimates = {k: k - (k + 1) * ratio * try_divide(n[k + 1], n[k]) for k in (1, 2, 3)}
    is_valid = reduce(Column.__and__, ((d > 0) & (d < k) for k, d in estimates.items()))
    discounts = when(is_valid, array(*estimates.values())).otherwise(
        array_literal(_FALLBACK_DISCOUNTS, "double")
    )
    return counts.groupBy("language").agg(
        discounts.alias("discounts"), F.count("*").alias("size")
    )


def _count_ngrams_by_order(
    texts: DataFrame, order: int, materialize: Materializer
) -> list[DataFrame]:
    """Return one count table per order, from pooled unigrams up to the highest order.

    Each table holds the n-gram keys, the Kneser-Ney ``count`` and the raw ``frequency``.
    """
    word_cols = [f"word_{i}" for i in range(order)]
    schema = ", ".join(f"{name} long" for name in ("language", *word_cols))
    occurrences = texts.mapInArrow(partial(_emit_ngrams, word_cols), schema)
    counts = occurrences.withColumn("frequency", lit(1))
    tables = []
    for ngram_cols in (word_cols[start:] for start in range(order)):
        counts = materialize(
            counts.groupBy("language", *ngram_cols).agg(
                F.count("*").alias("count"), F.sum("frequency").alias("frequency")
            )
        )
        keys = {
            "key": ngram_key_from_hashes(ngram_cols, "language"),
            "context": ngram_key_from_hashes(ngram_cols[:-1], "language"),
            "suffix": (
                ngram_key_from_hashes(ngram_cols[1:], "language")
                if ngram_cols[1:]
                else col(ngram_cols[0])
            ),
        }
        tables.append(counts.withColumns(keys).drop(*ngram_cols))
    pooled = counts.groupBy(col(word_cols[-1]).alias("key")).agg(
        F.sum("count").alias("count"), F.sum("frequency").alias("frequency")
    )
    pooled_keys = dict.fromkeys(
        ["language", "context", "suffix"], lit(_POOLED_ORDER).cast("long")
    )
    return [materialize(pooled.withColumns(pooled_keys)), *reversed(tables)]


def _interpolate(
    counts: DataFrame, lower_order_ngrams: DataFrame | None, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return one order's n-grams with their ``probability`` and contexts with their ``backoff``.

    Interpolates with ``lower_order_ngrams``, or with the ``uniform`` distribution if that is None.
    """
    discount_stats = materialize(_estimate_discounts(counts))
    discount = get("discounts", least("count", lit(3)).cast("int") - 1)
    discounted = counts.join(
        broadcast_if_small(discount_stats), "language"
    ).withColumns({"discount": discount, "uniform": 1 / (col("size") + 1)})
    context_aggs = [
        F.sum("count").alias("total"),
        (F.sum("discount") / F.sum("count")).alias("backoff"),
        F.sum("frequency").alias("uses"),
    ]
    if lower_order_ngrams is None:
        contexts = materialize(
            discounted.groupBy("context", "uniform").agg(*context_aggs)
        )
        # The pooled model has a single context, so it is safe to broadcast.
        lower_order_probs = broadcast(contexts.withColumnRenamed("uniform", "lower"))
        joined = discounted.join(lower_order_probs, "context")
    else:
        contexts = materialize(discounted.groupBy("context").agg(*context_aggs))
        lower_order_probs = lower_order_ngrams.selectExpr(
            "key AS suffix", "probability AS lower"
        )
        joined = discounted.join(contexts, "context").join(lower_order_probs, "suffix")
    backoff_prob = col("backoff") * col("lower")
    probability = (col("count") - col("discount")) / col("total") + backoff_prob
    weight = log10(probability / backoff_prob).alias("weight")
    ngrams = joined.select("key", "frequency", weight, probability.alias("probability"))
    return materialize(ngrams), contexts


@dataclass(frozen=True)
class KneserNey:
    """A fitted Kneser-Ney model. Inputs need ``text`` and a non-null 64-bit ``language`` hash.

    Text is split on ASCII whitespace without normalisation, and an end-of-text token is appended.
    Null text is treated as empty.
    """

    order: int
    # ``key``, ``frequency`` and log10 ``weight`` of every n-gram.
    weights: DataFrame
    # Pooled unknown-token probability, the baseline for the weights; None without training text.
    floor: float | None
    # Unigram-to-pooled-model ``backoff`` weight for each ``language`` seen in training.
    languages: DataFrame

    @classmethod
    def fit(cls, texts: DataFrame, order: int = 3) -> "KneserNey":
        """Fit the per-language models using only aggregations and joins, without n-gram pruning."""
        if order < 1:
            raise ValueError("order must be positive")
        with workspace(texts.sparkSession) as materialize:
            terms, contexts_by_order, ngrams = [], [], None
            for counts in _count_ngrams_by_order(
                texts.select("language", "text"), order, materialize
            ):
                ngrams, contexts = _interpolate(counts, ngrams, materialize)
                contexts_by_order.append(contexts)
                terms.append(ngrams.drop("probability"))
            # Unigram contexts contain no words, so they apply to every token of a language.
            pooled_context, unigram_contexts, *higher_order_contexts = contexts_by_order
            terms += [
                df.select("context", "uses", log10("backoff"))
                for df in higher_order_contexts
            ]
            weights = (
                reduce(DataFrame.union, terms)
                .groupBy("key")
                .agg(
                    F.max("frequency").alias("frequency"),
                    F.sum("weight").alias("weight"),
                )
            )
            [unknown_prob] = pooled_context.agg(expr("max(backoff * uniform)")).first()
            languages = stage(
                unigram_contexts.selectExpr("context AS language", "backoff")
            )
            return cls(order, stage(weights), unknown_prob, languages)

    def score(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_looped`` (tokens in loops) and ``perplexity``.

        The perplexity is null only if the model had no training text in any language.
        """
        extract_ngrams = partial(_extract_ngrams, self.order)
        count_cols = ("n_tokens", "n_looped")
        weight_sums = sum_weights(
            texts, extract_ngrams, self.weights, count_cols, mostly_absent=True
        )
        unknown_prob = lit(self.floor).cast("double") * coalesce("backoff", lit(1.0))
        perplexity = F.pow(10.0, -col("weight") / col("n_tokens")) / unknown_prob
        with_backoff = weight_sums.join(
            broadcast_if_small(self.languages), "language", "left"
        )
        return with_backoff.withColumn("perplexity", perplexity).drop(
            "weight", "backoff"
        )

    def save(self, path: str) -> None:
        """Save the model to a new path."""
        tables = {"weights": self.weights, "languages": self.languages}
        params = {"order": self.order, "floor": self.floor}
        save_model(self.weights.sparkSession, path, params, tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KneserNey":
        """Load a model written by ``save``."""
        return cls(**load_model(spark, path))
