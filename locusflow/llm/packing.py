"""Packing of tokenized documents into fixed-capacity sequences, using minimum bin slack.

Each document fills as many whole sequences as it can, and its remainder is kept as a single piece.
Every further sequence takes the longest remaining piece, then the pieces that best fill the rest,
found by subset-sum (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so a single plan is computed from the corpus-wide length
histogram. The plan's size depends on the capacity, not on the number of documents.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from locusflow.functions.literals import create_local_dataframe
from locusflow.llm.batches import (
    split_batches_by_bytes,
    lean_memory,
    sizes_to_offsets,
    positions_within_segments,
)
from locusflow.llm.corpus import decodable, flatten_doc
from locusflow.llm.tokens import Encoder, Vocabulary
from locusflow.operators.joins import fits_broadcast
from locusflow.operators.ranking import add_row_number
from locusflow.storage.scratch import low_footprint_settings, stage, stage_bucketed

# The dtype of the token ids in the binary ``ids`` column.
ID_TYPE = np.dtype("<u4")
_PLAN_SCHEMA = "length long, first long, last long, copies long, first_sequence long, first_offset long"
# Must be a power of two, so that each partition's serial numbers start on a block boundary.
_PIECES_PER_BLOCK = 8192


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of lengths from ``length_counts`` with the largest sum within ``capacity``.

    Reachable sums are tracked in a bitset, where bit s is set if the sum s is reachable. Copies of a
    length are added in bundles of 1, 2, 4, ..., and the bitset before each bundle is saved for
    backtracking. Longer lengths are tried first, leaving short ones to fill gaps in later sequences.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    bundles = []
    for length in sorted(
        (length for length in length_counts if length <= capacity), reverse=True
    ):
        copies = min(length_counts[length], capacity // length)
        bundle_size = 1
        while copies:
            bundle_size = min(bundle_size, copies)
            bundles.append((length, bundle_size, reachable))
            reachable |= (reachable << length * bundle_size) & capacity_mask
            copies = copies - bundle_size
            bundle_size = 2 * bundle_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, bundle_size, reachable_before in reversed(bundles):
        if not reachable_before >> total & 1:
            selected[length] += bundle_size
            total -= length * bundle_size
    return selected


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns that cover all pieces, each with the number of sequences using it."""
    remaining = {length: count for length, count in length_counts.items() if count}
    if not all(0 < length <= capacity for length in remaining):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    while remaining:
        longest = max(remaining)
        pattern = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        n_sequences = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        yield pattern, n_sequences
        for length, copies in pattern.items():
            remaining[length] -= copies * n_sequences
            if not remaining[length]:
                del remaining[length]


def _plan_rows(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield plan rows that map ranges of pieces, numbered in length order, to pattern positions."""
    lengths = sorted(length_counts)
    next_number = dict(
        zip(lengths, accumulate((length_counts[n] for n in lengths), initial=1))
    )
    first_sequence = 0
    for pattern, n_sequences in plan_sequences(length_counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first_number = next_number[length]
            next_number[length] += copies * n_sequences
            yield length, first_number, next_number[
                length
            ] - 1, copies, first_sequence, offset
            offset += copies * length
        first_sequence += n_sequences


def _pieces(
    batch: pa.RecordBatch, encoder: Encoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids.astype(ID_TYPE, copy=False), offsets[1:], end_id)
    doc_tokens = np.diff(offsets).astype(np.int64) + 1
    n_pieces = -(-doc_tokens // capacity)
    row_indices = np.repeat(np.arange(len(batch)), n_pieces)
    starts = positions_within_segments(n_pieces) * capacity
    lengths = np.minimum(doc_tokens[row_indices] - starts, capacity)
    byte_offsets = sizes_to_offsets(lengths * ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(row_indices), buffers),
            "doc_tokens": doc_tokens[row_indices],
        }
    )


def _cut(
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with lean_memory():
        encoder = None
        for batch in split_batches_by_bytes(batches):
            encoder = encoder or Encoder(vocabulary)
            yield _pieces(batch, encoder, capacity, end_id)
        del encoder


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document, its ``ids`` encoded
    as ``ID_TYPE``, and the document's ``doc_tokens``. A null or empty text yields only ``end_id``.
    Duplicate rows and rows with a null id are treated like any other, and texts may be any length.
    Other columns are ignored, and empty input gives no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    return docs.select(col("doc_id").cast("long"), decodable("text")).mapInArrow(
        partial(_cut, vocabulary, capacity, end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Requires ``doc_id``, ``start`` and ``length``; other columns pass through. Pieces of equal length
    are assigned in order of id and start, using range partitioning so that a common length does not
    cause skew.

    The piece data is never shuffled, regardless of size. It is stored in blocks in input order, and
    each block's positions are joined back to it as a single array, at eight bytes per piece.
    """
    sort_keys = ["length", "doc_id", "start"]
    serial = monotonically_increasing_id().alias("serial")
    block = expr(f"serial DIV {_PIECES_PER_BLOCK}").alias("block")
    with low_footprint_settings(pieces.sparkSession):
        wrapped = pieces.select(*sort_keys, serial, struct("*").alias("doc"))
        bucketed = stage_bucketed(wrapped.select("*", block), "block")
        length_counts = dict(bucketed.groupBy("length").count().collect())
        plan = create_local_dataframe(
            pieces.sparkSession, _plan_rows(length_counts, capacity), _PLAN_SCHEMA
        )
        block_positions = stage(
            add_row_number(
                bucketed.select(*sort_keys, "serial"), [*sort_keys, "serial"], "number"
            )
            .join(broadcast(plan), "length")
            .filter("number BETWEEN first AND last")
            .selectExpr(
                "serial",
                "first_sequence + (number - first) DIV copies AS sequence_id",
                "first_offset + (number - first) % copies * length AS offset",
            )
            .withColumn("place", col("sequence_id") * capacity + col("offset"))
            .groupBy(block)
            .agg(
                expr("sort_array(collect_list(struct(serial, place))).place AS places")
            )
        )
    join_hint = "broadcast" if fits_broadcast(block_positions) else "shuffle_hash"
    position_expr = f"places[int(serial % {_PIECES_PER_BLOCK})]"
    new_columns = {
        "sequence_id": expr(f"{position_expr} DIV {capacity}"),
        "offset": expr(position_expr) % capacity,
    }
    return flatten_doc(
        bucketed.join(block_positions.hint(join_hint), "block"), new_columns
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, and ``ids`` padded to capacity.

    The ``doc_ids``, ``starts`` and ``offsets`` arrays give each piece's origin and its position in
    the sequence, as needed to build an attention mask.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "start", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        assigned_pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.start").alias("starts"),
            col("parts.offset").alias("offsets"),
            rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        )
    )


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize and pack a corpus into training sequences. Empty input gives no sequences."""
    pieces = split_into_pieces(docs, vocabulary, capacity, end_id)
    return assemble_sequences(
        assign_pieces_to_sequences(pieces, capacity), capacity, pad_id
    )
