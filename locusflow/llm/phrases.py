"""Document fingerprinting with locally consistent parsing.

A text is parsed bottom-up into progressively longer phrases, each identified by a hash of its
children (its ``name``). Phrase boundaries come from deterministic coin tossing (Cole and Vishkin,
1986; Sahinalp and Vishkin, 1996), which depends on only a few neighbouring symbols. Equal
substrings are therefore split and hashed identically at any position, except for a few phrases per
level at either end. This also allows parsing a long text in chunks, with each level carrying only a
few symbols of state between chunks.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    size,
    sort_array,
    split,
)
from pyspark.sql.types import StringType, StructField, StructType

from locusflow.llm.batches import (
    split_batches_by_bytes,
    mix64,
    sizes_to_offsets,
    positions_within_segments,
    run_lengths,
    run_start_mask,
)
from locusflow.llm.corpus import column_named, decodable

# Four rounds reduce 64-bit hashes to 128, 14, 8 and finally 6 distinct labels.
_COIN_TOSSING_ROUNDS = 4
# With six labels, a phrase has at most 12 children. The last two weights are used to hash runs.
_WEIGHTS = mix64(np.arange(1, 21, dtype=np.uint64)) | 1
_MAX_BATCH_BYTES = 1 << 18
_MAX_BUFFERED_CHUNKS = 256


class Phrases(NamedTuple):
    """The phrases of one level. ``owner`` is the text's index; lengths are in code points."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    name: np.ndarray


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


def _deterministic_coin_toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Relabel each symbol by the lowest bit in which it differs from its predecessor."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[first] = 1
    lowest_bit = diff_bits & (~diff_bits + 1)
    return np.bitwise_count(lowest_bit - 1) * 2 + ((labels & lowest_bit) != 0)


def _group_runs(
    names: np.ndarray, first: np.ndarray, unseen: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of a repeated symbol into one phrase, so that adjacent symbols differ.

    ``unseen`` is the number of additional symbols in the first run that are not in ``names``.
    """
    is_start = run_start_mask(names)
    is_start[first] = True
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=len(names))
    hashes = names[starts]
    sizes[0] += unseen
    runs = np.flatnonzero(sizes > 1)
    hashes[runs] = mix64(
        hashes[runs] * _WEIGHTS[-1] + sizes[runs].astype(np.uint64) * _WEIGHTS[-2]
    )
    return starts, hashes


def _group_at_local_maxima(
    names: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Start a phrase at every local maximum of the labels, avoiding single-symbol phrases."""
    labels = names
    for _ in range(_COIN_TOSSING_ROUNDS):
        labels = _deterministic_coin_toss(labels, first)
    is_start = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    is_start[first - 1] = is_start[(first + 1) % len(names)] = False
    is_start[first] = True
    starts = np.flatnonzero(is_start)
    sizes = np.diff(starts, append=len(names))
    sums = np.add.reduceat(
        (names + 1) * _WEIGHTS[positions_within_segments(sizes)], starts
    )
    return starts, np.where(sizes > 1, mix64(sums), names[starts])


def parse_phrases(texts: Sequence[str], min_length: int) -> Iterator[Phrases]:
    """Yield each level's new phrases that span at least ``min_length`` code points or a whole text.

    Level 0 holds the code points, odd levels hold runs, and even levels hold the phrases between
    local maxima. All texts are parsed in one batch, but independently of each other.
    """
    offsets = sizes_to_offsets([len(text) for text in texts])
    names = _code_points("".join(texts))
    bounds = np.arange(len(names) + 1)
    first = offsets[:-1][np.diff(offsets) > 0]
    is_new = np.ones(len(names), bool)
    group_fn = _group_runs
    next_group_fn = _group_at_local_maxima
    while True:
        lengths = np.diff(bounds)
        is_eligible = lengths >= min_length
        is_eligible[first[np.diff(first, append=len(names)) == 1]] = True
        selected = np.flatnonzero(is_eligible & is_new)
        text_ids = np.searchsorted(offsets, bounds[selected], "right") - 1
        yield Phrases(
            text_ids,
            bounds[selected] - offsets[text_ids],
            lengths[selected],
            mix64(~names[selected]),
        )
        if len(names) == len(first):
            return
        starts, hashes = group_fn(names, first)
        is_new = np.diff(starts, append=len(names)) > 1
        names = hashes
        first = np.searchsorted(starts, first)
        bounds = np.append(bounds[starts], bounds[-1])
        group_fn, next_group_fn = next_group_fn, group_fn


class _StreamingLevel:
    """Parser state for one level of a chunked text. Buffers the last phrase, which may still grow.

    A run is buffered as one symbol plus a count of the rest. Any other phrase is buffered together
    with the preceding symbols that its labels depend on.
    """

    def __init__(self, groups_runs: bool) -> None:
        self._groups_runs = groups_runs
        self._names = np.empty(0, np.uint64)
        self._starts = np.empty(0, np.int64)
        self._unseen = self._context = 0

    def feed(
        self, names: np.ndarray, bounds: np.ndarray, is_last: bool
    ) -> tuple[np.ndarray, ...]:
        """Consume symbols and return the completed phrases' hashes, bounds and ``is_new`` mask."""
        names = np.append(self._names, names)
        bounds = np.append(self._starts, bounds)
        group_fn = (
            partial(_group_runs, unseen=self._unseen)
            if self._groups_runs
            else _group_at_local_maxima
        )
        starts, hashes = group_fn(names, np.zeros(1, np.int64))
        starts, hashes = (
            starts[starts >= self._context],
            hashes[starts >= self._context],
        )
        sizes = np.diff(starts, append=len(names))
        sizes[0] += self._unseen
        if self._groups_runs:
            self._unseen, buffered = sizes[-1] - 1, starts[-1:]
        else:
            self._context = min(starts[-1], _COIN_TOSSING_ROUNDS + 1)
            buffered = np.arange(starts[-1] - self._context, len(names))
        self._names, self._starts = names[buffered], bounds[buffered]
        if is_last:
            return hashes, np.append(bounds[starts], bounds[-1]), sizes > 1
        return hashes[:-1], bounds[starts], sizes[:-1] > 1


def _parse_in_chunks(
    text: str, min_length: int, chunk_size: int
) -> Iterator[tuple[int, Phrases]]:
    levels = []
    for start in range(0, len(text), chunk_size):
        names = _code_points(text[start : start + chunk_size])
        is_last = start + chunk_size >= len(text)
        bounds = start + np.arange(len(names) + 1)
        is_new = np.ones(len(names), bool)
        for level in count():
            lengths = np.diff(bounds)
            selected = np.flatnonzero((lengths >= min(min_length, len(text))) & is_new)
            text_ids = np.zeros_like(selected)
            yield level, Phrases(
                text_ids, bounds[selected], lengths[selected], mix64(~names[selected])
            )
            if not len(names) or lengths[0] == len(text):
                break
            if level == len(levels):
                levels.append(_StreamingLevel(groups_runs=level % 2 == 0))
            names, bounds, is_new = levels[level].feed(names, bounds, is_last)


def parse_phrases_streaming(
    texts: Sequence[str], min_length: int, chunk_size: int = _MAX_BATCH_BYTES
) -> Iterator[tuple[int, Phrases]]:
    """Yield the output of ``parse_phrases`` as ``(level, phrases)`` batches of bounded size.

    Memory use does not grow with text length, because a text longer than ``chunk_size`` is parsed
    separately, one chunk at a time. Its last phrase still spans the whole text.
    """
    short_texts = [text if len(text) <= chunk_size else "" for text in texts]
    yield from enumerate(parse_phrases(short_texts, min_length))
    for text_id, text in enumerate(texts):
        if len(text) > chunk_size:
            for level, phrases in _parse_in_chunks(text, min_length, chunk_size):
                yield level, phrases._replace(owner=phrases.owner + text_id)


def _bottom_k_per_text(keys: Sequence[np.ndarray], sketch_size: int) -> np.ndarray:
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[run_start_mask(sorted_keys)]
    return distinct_keys[
        positions_within_segments(run_lengths(distinct_keys >> 32)) < sketch_size
    ]


def compute_fingerprints(
    texts: Sequence[str], min_length: int = 8, sketch_size: int = 64
) -> list[str]:
    """Return each text's root hash followed by its ``sketch_size`` smallest phrase hashes.

    Hashes are hex-encoded and joined with hyphens; phrase hashes are truncated to 32 bits.
    """
    root_hashes = np.zeros(len(texts), np.uint64)
    keys = []
    for _, phrases in parse_phrases_streaming(texts, min_length):
        # The last phrase emitted for a text spans the whole text.
        root_hashes[phrases.owner] = phrases.name
        keys.append(phrases.owner << 32 | (phrases.name >> 32).view(np.int64))
        if sum(map(len, keys)) > _MAX_BATCH_BYTES or len(keys) > _MAX_BUFFERED_CHUNKS:
            keys = [_bottom_k_per_text(keys, sketch_size)]
    keys = _bottom_k_per_text(keys, sketch_size)
    hashes = keys.astype(">u4")
    spans = pairwise(np.searchsorted(keys, np.arange(len(texts) + 1) << 32))
    sketches = (hashes[start:end].tobytes().hex("-", 4) for start, end in spans)
    return [
        f"{root:016x}-{sketch}" for root, sketch in zip(root_hashes.tolist(), sketches)
    ]


def _fingerprint_batches(
    columns: Mapping[str, str],
    min_length: int,
    sketch_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, list(columns), _MAX_BATCH_BYTES):
        texts = {
            name: batch[source].fill_null("").to_pylist()
            for source, name in columns.items()
        }
        distinct_texts = list({text for column in texts.values() for text in column})
        fingerprints = dict(
            zip(
                distinct_texts,
                compute_fingerprints(distinct_texts, min_length, sketch_size),
            )
        )
        result = batch.drop_columns(list(columns))
        for name, column in texts.items():
            result = result.append_column(
                name, pa.array(map(fingerprints.get, column), pa.string())
            )
        yield result


def fingerprint_texts(
    df: DataFrame,
    columns: Mapping[str, str] | None = None,
    min_length: int = 8,
    sketch_size: int = 64,
) -> DataFrame:
    """Replace text columns with their fingerprints, row by row and without a shuffle.

    ``columns`` maps each text column to its output column, by default ``text`` to ``fingerprint``.
    Other columns pass through unless they collide with an output name. Null texts are treated as
    empty, long texts are parsed in full with bounded memory, and empty input gives empty output.
    Equal texts have equal fingerprints; different texts differ barring a 64-bit hash collision.
    """
    columns = dict(columns or {"text": "fingerprint"})
    other_cols = [
        name for name in df.columns if name not in (*columns, *columns.values())
    ]
    # Use positional aliases internally, since mapInArrow reads a dot in a name as a nested field.
    other_aliases = [f"other_{n}" for n in range(len(other_cols))]
    text_aliases = {f"text_{n}": f"fingerprint_{n}" for n in range(len(columns))}
    df = df.select(*map(column_named, other_cols), *map(decodable, columns)).toDF(
        *other_aliases, *text_aliases
    )
    fingerprint_fields = [
        StructField(name, StringType()) for name in text_aliases.values()
    ]
    schema = StructType([*df.select(other_aliases).schema, *fingerprint_fields])
    result_df = df.mapInArrow(
        partial(_fingerprint_batches, text_aliases, min_length, sketch_size), schema
    )
    return result_df.toDF(*other_cols, *columns.values())


def jaccard_similarity(
    left: Column | str, right: Column | str, sketch_size: int = 64
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    The result is exact if the union has at most ``sketch_size`` phrases. Otherwise it is an
    estimate with a standard error below ``0.5 / sqrt(sketch_size)``. Two empty texts have a
    similarity of 1.
    """
    left_sketch, right_sketch = (
        F.slice(split(side, "-"), 2, sketch_size) for side in (left, right)
    )
    union_sketch = F.slice(
        sort_array(array_union(left_sketch, right_sketch)), 1, sketch_size
    )
    return size(
        array_intersect(array_intersect(left_sketch, right_sketch), union_sketch)
    ) / size(union_sketch)


def _phrase_batches(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, limit=_MAX_BATCH_BYTES):
        for level, phrases in parse_phrases_streaming(
            batch["text"].fill_null("").to_pylist(), min_length
        ):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(phrases.owner),
                    "level": np.full(len(phrases.owner), level, np.int32),
                    "start": phrases.start,
                    "length": phrases.length,
                    "name": phrases.name.view(np.int64),
                }
            )


def build_phrase_table(docs: DataFrame, min_length: int = 64) -> DataFrame:
    """Return one row per phrase from ``parse_phrases``.

    The columns are ``doc_id``, ``level``, ``start``, ``length`` and ``name`` (the phrase hash).
    Group by ``name`` to find passages shared between documents. Null and empty texts yield no rows.
    """
    return docs.select(col("doc_id").cast("long"), decodable("text")).mapInArrow(
        partial(_phrase_batches, min_length),
        "doc_id long, level int, start long, length long, name long",
    )
