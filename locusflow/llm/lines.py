"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Two lines are within k edits if deleting at most k symbols from each leaves the same variant, with
the deletions falling into at most k gaps (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007). The join key is the hash of a variant together with its k gaps. All lines that
share a key are therefore neighbours, so each is verified only against the earliest line with that
key, which avoids an all-pairs comparison.

Each line has many variants, so they are generated once per distinct line and skipped for lines that
cannot have a neighbour: k edits leave one of k + 1 segments intact, so neighbours must share one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    get,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from locusflow.functions.barriers import compute_once
from locusflow.llm.batches import split_batches_by_bytes, mix64, to_utf8_bytes
from locusflow.llm.bloom import bloom_filter, might_contain
from locusflow.llm.corpus import DOC_KEY_COLUMNS, attach, doc_key_columns, flatten_doc
from locusflow.llm.ngrams import hash_strings
from locusflow.operators.ranking import add_row_number
from locusflow.storage.scratch import Materializer, stage, workspace

_LINE_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "line_no"]
_MAX_KEYS_PER_BATCH = 1 << 18
_NOT_BLANK = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class EditDistanceConfig:
    """Criteria for treating two lines as duplicates. Leading and trailing whitespace is ignored."""

    # Maximum insertions, deletions and substitutions. A line of n symbols has ~(2n)^k / k! keys.
    max_edits: int = 1
    # Words are split on any ASCII whitespace.
    unit: Literal["word", "character"] = "word"
    # Shorter lines must match exactly, since a single edit can change their whole meaning.
    min_symbols: int = 5

    def __post_init__(self):
        if self.max_edits < 0 or self.unit not in ("word", "character"):
            raise ValueError(
                "max_edits must not be negative, and unit must be word or character"
            )

    def symbols(self, line: bytes) -> list[bytes]:
        """Split a line into words or characters, depending on ``unit``."""
        if self.unit == "word":
            return line.split()
        return [
            character.encode() for character in line.strip().decode(errors="replace")
        ]

    def segment_keys(self, symbols: Sequence[bytes]) -> list[int]:
        """Return segment hashes to use as blocking keys; near-duplicate lines share at least one.

        Segments are sized for the shorter line of a pair. The first and last are anchored at the
        ends of the line, and inner segments are hashed at every shift that edits can cause.
        """
        n_symbols = len(symbols)
        max_edits = self.max_edits
        shorter_lengths = (
            range(max(n_symbols - max_edits, self.min_symbols), n_symbols + 1)
            if max_edits
            else ()
        )
        keys = set()
        for width in {length // (max_edits + 1) for length in shorter_lengths}:
            starts = [(0, 0), (max_edits, n_symbols - width)]
            for segment in range(1, max_edits):
                shifted_starts = range(
                    max(segment * width - max_edits, 0), segment * width + max_edits + 1
                )
                starts += [(segment, start) for start in shifted_starts]
            for segment, start in starts:
                keys.add(
                    xxh3_64_intdigest(
                        b" ".join(symbols[start : start + width]), segment
                    )
                    >> 1
                )
        return list(keys)


def variant_keys(
    hashes: np.ndarray, n_gaps: int, first_slot: int = 1
) -> Iterator[np.ndarray]:
    """Yield the keys of all variants with ``n_gaps`` gaps, each gap with or without a deletion.

    Symbols and gaps occupy numbered slots, and a key is the sum of one hash per (symbol, slot).
    """
    slot_hashes = mix64(
        np.arange(first_slot, first_slot + len(hashes) + 1, dtype=np.uint64)
    )
    prefix_sums = np.cumulative_sum(
        mix64(hashes ^ slot_hashes[:-1]), include_initial=True
    )
    if n_gaps == 1:
        shifted_sums = np.cumulative_sum(
            mix64(hashes ^ slot_hashes[1:]), include_initial=True
        )
        yield prefix_sums[:-1] + (prefix_sums[-1] - prefix_sums[1:])
        yield prefix_sums + (shifted_sums[-1] - shifted_sums)
        return
    for prefix_len in range(len(hashes) + 1):
        for suffix_start in range(prefix_len, min(prefix_len + 1, len(hashes)) + 1):
            for suffix_keys in variant_keys(
                hashes[suffix_start:], n_gaps - 1, first_slot + prefix_len + 1
            ):
                yield prefix_sums[prefix_len] + suffix_keys


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch_idx = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    return mismatch_idx is None or any(
        is_within_edit_distance(
            left[mismatch_idx + skip_left :],
            right[mismatch_idx + skip_right :],
            max_edits - 1,
        )
        for skip_left, skip_right in ((1, 1), (1, 0), (0, 1))
    )


def _digest_lines(
    bound: EditDistanceConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        row_indices = []
        line_nos = []
        digests = []
        segments = []
        for row_idx, text in enumerate(to_utf8_bytes(batch["text"])):
            for line_no, line in enumerate(text.split(b"\n")):
                if symbols := bound.symbols(line):
                    row_indices.append(row_idx)
                    line_nos.append(line_no)
                    digests.append(xxh3_128_digest(b" ".join(symbols)))
                    segments.append(bound.segment_keys(symbols))
        yield (
            batch.drop_columns("text")
            .take(pa.array(row_indices, pa.int32()))
            .append_column("line_no", pa.array(line_nos, pa.int32()))
            .append_column("digest", pa.array(digests, pa.binary()))
            .append_column("segments", pa.array(segments, pa.list_(pa.int64())))
        )


def _emit_variants(
    bound: EditDistanceConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch(keys: list[np.ndarray], ranks: list[int]) -> pa.RecordBatch:
        key_ranks = np.repeat(np.array(ranks, np.int64), [len(chunk) for chunk in keys])
        return pa.record_batch(
            {"key": np.concatenate(keys).view(np.int64), "rank": key_ranks}
        )

    keys, ranks, n_buffered = [], [], 0
    for batch in split_batches_by_bytes(batches, ["line"]):
        for rank, line in zip(batch["rank"].to_pylist(), to_utf8_bytes(batch["line"])):
            for chunk in variant_keys(
                hash_strings(bound.symbols(line)), bound.max_edits
            ):
                keys.append(chunk)
                ranks.append(rank)
                n_buffered += len(chunk)
                if n_buffered >= _MAX_KEYS_PER_BATCH:
                    yield build_batch(keys, ranks)
                    keys, ranks, n_buffered = [], [], 0
    if keys:
        yield build_batch(keys, ranks)


def _verify_candidate_pairs(
    bound: EditDistanceConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, ["line", "earlier_line"]):
        pairs = zip(to_utf8_bytes(batch["line"]), to_utf8_bytes(batch["earlier_line"]))
        is_match = [
            is_within_edit_distance(*map(bound.symbols, pair), bound.max_edits)
            for pair in pairs
        ]
        yield batch.select(_LINE_KEY_COLUMNS).filter(is_match)


def _apply_bloom_filter(
    bloom: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(
            might_contain(bloom.value, batch["key"].to_numpy().view(np.uint64))
        )


def _find_duplicates_and_candidates(
    docs: DataFrame, bound: EditDistanceConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of exact duplicates, and each document's near-duplicate candidate ``line_nos``."""
    with workspace(docs.sparkSession) as materialize:
        lines = materialize(
            docs.select(*doc_key_columns(), "text").mapInArrow(
                partial(_digest_lines, bound),
                "doc_order long, text_hash long, line_no int, digest binary, segments array<long>",
            )
        )
        distinct_lines = materialize(
            lines.groupBy("digest").agg(
                F.min(struct(*_LINE_KEY_COLUMNS)).alias("earliest"),
                count("*").alias("copies"),
                first("segments").alias("segments"),
            )
        )
        exact_duplicates = (
            lines.join(
                distinct_lines.filter("copies > 1").select("digest", "earliest"),
                "digest",
            )
            .filter(struct(*_LINE_KEY_COLUMNS) != col("earliest"))
            .select(*_LINE_KEY_COLUMNS)
        )
        segments = distinct_lines.select(
            "earliest.*", explode("segments").alias("segment")
        )
        shared_segments = materialize(
            segments.groupBy("segment").count().filter("count > 1").select("segment")
        )
        candidates = segments.join(shared_segments, "segment", "left_semi").groupBy(
            *DOC_KEY_COLUMNS
        )
        return stage(exact_duplicates), stage(
            candidates.agg(collect_set("line_no").alias("line_nos"))
        )


def _read_lines(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    with_lines = compute_once(
        attach(docs, candidates, "inner"), {"lines": split("doc.text", "\n")}
    )
    selected_lines = transform(
        "line_nos", lambda n: struct(n.alias("line_no"), get("lines", n).alias("line"))
    )
    return with_lines.select(*DOC_KEY_COLUMNS, inline(selected_lines)).distinct()


def _find_near_duplicate_lines(
    lines: DataFrame, bound: EditDistanceConfig, materialize: Materializer
) -> DataFrame:
    """Return the keys of lines within the edit distance bound of a line with a lower ``rank``.

    Nearly all variants are unique to one line. They are shuffled once to find the shared keys, then
    regenerated and pruned with a Bloom filter of those keys, which is cheaper than storing them.
    """
    texts = lines.select("rank", "line")
    schema = "key long, rank long"
    earliest_by_key = materialize(
        texts.mapInArrow(partial(_emit_variants, bound), schema)
        .groupBy("key")
        .agg(F.min("rank").alias("earlier"), count("*").alias("count"))
        .filter("count > 1")
        .drop("count")
    )
    with bloom_filter(earliest_by_key) as bloom:
        variants = texts.mapInArrow(
            lambda batches: _apply_bloom_filter(bloom, _emit_variants(bound, batches)),
            schema,
        )
        matches = variants.join(earliest_by_key, "key").filter("earlier < rank")
        candidate_pairs = materialize(matches.select("rank", "earlier").distinct())
    return (
        candidate_pairs.join(lines, "rank")
        .join(texts.toDF("earlier", "earlier_line"), "earlier")
        .mapInArrow(
            partial(_verify_candidate_pairs, bound),
            "doc_order long, text_hash long, line_no int",
        )
    )


def _find_duplicate_lines(docs: DataFrame, bound: EditDistanceConfig) -> DataFrame:
    """Return one row per document with duplicates, listing their line numbers in ``removed``."""
    exact_duplicates, candidates = _find_duplicates_and_candidates(docs, bound)
    with workspace(docs.sparkSession) as materialize:
        ranked = add_row_number(
            materialize(_read_lines(docs, candidates)), _LINE_KEY_COLUMNS, "rank"
        )
        by_document = exact_duplicates.union(
            _find_near_duplicate_lines(ranked, bound, materialize)
        ).groupBy(*DOC_KEY_COLUMNS)
        return stage(by_document.agg(collect_set("line_no").alias("removed")))


def drop_duplicate_lines(
    docs: DataFrame, bound: EditDistanceConfig = EditDistanceConfig()
) -> DataFrame:
    """Remove lines within the edit distance bound of an earlier line, keeping every input row.

    Lines are split on line feeds and ordered by document, then by position. The earlier line may be
    in the same document and may itself be removed. Blank lines are always kept, null text stays
    null, and duplicate rows all get the same text.

    Adds or replaces the columns ``n_lines`` (the non-blank line count) and ``n_removed``; all other
    columns pass through. Lines are compared in full at any length. Empty input gives empty output.
    """
    annotated = compute_once(
        attach(docs, _find_duplicate_lines(docs, bound)),
        {"lines": split("doc.text", "\n")},
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduplicated_text = array_join(
        transform(retained_line_nos, lambda n: get("lines", n)), "\n"
    )
    non_blank_lines = F.filter("lines", lambda line: line.rlike(_NOT_BLANK))
    return flatten_doc(
        annotated,
        {
            "text": coalesce(deduplicated_text, "doc.text"),
            "n_lines": zeroifnull(array_size(non_blank_lines)).cast("long"),
            "n_removed": zeroifnull(array_size("removed")).cast("long"),
        },
    )
