"""Format conversations as ChatML with a loss mask, using vectorized byte assembly.

A turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. No per-turn strings are built: offsets are
computed from the segment lengths, and each column's bytes are scattered into one Arrow buffer.

To prevent texts and roles from injecting special tokens, a backslash is inserted between every
``<`` and ``|`` separated by zero or more backslashes. All other text is unchanged.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    isnull,
    lit,
    regexp_replace,
    replace,
    struct,
    xxhash64,
)

from locusflow.llm.batches import (
    split_batches_by_bytes,
    sizes_to_offsets,
    run_lengths,
    rebatch_by_key,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Replaces a newline inside a role, which would otherwise terminate the header.
_ROLE_NEWLINE_ESCAPE = "<|newline|>"
_TURN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPED = re.compile(r"<\\(\\*)\|")

_CONTENT_INDEX = 3
_SCATTER_BYTES = 1 << 20
_FORMATTED_SCHEMA = (
    "conv_id long, part struct<block: long, stretch: long>, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)


def escape(text: Column) -> Column:
    """Escape any sequence that could start a special token."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"<\1|", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a ChatML string into the original (role, text) pair of each turn."""
    return [
        (unescape(role.replace(_ROLE_NEWLINE_ESCAPE, "\n")), unescape(text))
        for role, text in _TURN.findall(formatted)
    ]


def _scatter(strings: pa.Array, dest_offsets: np.ndarray, output: np.ndarray) -> None:
    """Copy each string's bytes to its destination offset in ``output``, in bounded-size chunks."""
    _, offsets_buffer, data_buffer = strings.buffers()
    src_offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    shifts = dest_offsets - src_offsets[:-1]
    for start in range(src_offsets[0], src_offsets[-1], _SCATTER_BYTES):
        end = min(start + _SCATTER_BYTES, src_offsets[-1])
        indices = np.arange(start, end) + np.repeat(
            shifts, np.diff(src_offsets.clip(start, end))
        )
        output[indices] = np.frombuffer(data_buffer, np.uint8, end - start, start)


def _assemble_conversations(learn_end_marker: bool, turns: pa.Table) -> pa.RecordBatch:
    role, text = (
        turns[name].cast(pa.string()).combine_chunks() for name in ("role", "text")
    )
    start_marker, newline, end_marker = (
        pa.repeat(marker, len(turns)) for marker in (TURN_START, "\n", f"{TURN_END}\n")
    )
    segments = [start_marker, role, newline, text, end_marker]
    byte_offsets, char_offsets = (
        sizes_to_offsets(
            np.column_stack([length_fn(segment) for segment in segments]).ravel()
        )
        for length_fn in (pc.binary_length, pc.utf8_length)
    )
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    for index, segment in enumerate(segments):
        _scatter(
            segment,
            byte_offsets[index : -1 : len(segments)],
            np.frombuffer(buffer, np.uint8),
        )

    n_turns = run_lengths(turns["part_key"].to_numpy())
    part_offsets = sizes_to_offsets(n_turns)
    offsets_buffer = pa.py_buffer(byte_offsets[part_offsets * len(segments)])
    texts = pa.LargeStringArray.from_buffers(len(n_turns), offsets_buffer, buffer)

    loss_indices = np.flatnonzero(turns["learned"].to_numpy())
    base_offsets = np.repeat(char_offsets[part_offsets[:-1] * len(segments)], n_turns)[
        loss_indices
    ]
    starts, ends = (
        char_offsets[loss_indices * len(segments) + _CONTENT_INDEX + i] - base_offsets
        for i in (0, 1)
    )
    if learn_end_marker:
        ends += len(TURN_END)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].combine_chunks().take(part_offsets[:-1]),
            "part": turns["part"].combine_chunks().take(part_offsets[:-1]),
            "n_turns": n_turns,
            "text": texts.cast(pa.string()),
            "loss_spans": pa.ListArray.from_arrays(
                np.searchsorted(loss_indices, part_offsets), spans
            ),
        }
    )


def _format_batches(
    learn_end_marker: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for turns in rebatch_by_key(split_batches_by_bytes(batches), "part_key"):
        yield _assemble_conversations(learn_end_marker, turns)


def _turn_block_index(max_turns: int) -> Column:
    return coalesce(floor(col("turn") / max_turns), lit(2**63 - 1))


def find_multipart_conversations(turns: DataFrame, max_turns: int = 1024) -> DataFrame:
    """Return the ``conv_id`` of each conversation split into multiple parts. Reads no text."""
    block = _turn_block_index(max_turns)
    is_multipart = (count("*") > max_turns) | (F.min(block) < F.max(block))
    return (
        turns.groupBy("conv_id")
        .agg(is_multipart.alias("parted"))
        .filter("parted")
        .drop("parted")
    )


def format_conversations(
    turns: DataFrame,
    learned_roles: Sequence[str] = ("assistant",),
    learn_end_marker: bool = False,
    max_turns: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ChatML with a single shuffle.

    The output columns are ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``: the
    zero-based, end-exclusive code point ranges of the texts from ``learned_roles``. A conversation
    produces one row if it has at most ``max_turns`` turns, all numbered below ``max_turns``. Longer
    ones are split into parts that are formatted by different tasks; concatenating their texts in
    ``part`` order gives the full conversation.

    Turns are ordered by number (nulls last), with ties broken by role and text. Duplicate rows
    produce duplicate turns. A null role or text is treated as empty, and rows with a null id form
    one conversation. Texts are never truncated, other columns are ignored, and empty input produces
    empty output.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive")
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    sort_cols = [asc_nulls_last("turn"), "role", "text"]
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "block").orderBy(*sort_cols)
    )
    part = struct("block", floor((col("number") - 1) / max_turns).alias("stretch"))
    return (
        turns.select(
            col("conv_id").cast("long"),
            _turn_block_index(max_turns).alias("block"),
            "turn",
            role.alias("role"),
            text.alias("text"),
        )
        .withColumn("number", row_number)
        .sortWithinPartitions("conv_id", "block", "number")
        .select(
            "conv_id",
            part.alias("part"),
            xxhash64(isnull("conv_id"), "conv_id", part).alias("part_key"),
            col("role").isin(*learned_roles).alias("learned"),
            replace(escape(col("role")), lit("\n"), lit(_ROLE_NEWLINE_ESCAPE)).alias(
                "role"
            ),
            escape(col("text")).alias("text"),
        )
        .mapInArrow(partial(_format_batches, learn_end_marker), _FORMATTED_SCHEMA)
    )
