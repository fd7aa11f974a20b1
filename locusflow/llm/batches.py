"""NumPy and Arrow helpers for executor-side code that processes bounded-size batches."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def positions_within_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the sizes of consecutive segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of equal values."""
    return np.diff(np.flatnonzero(run_start_mask(values)), append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_utf8_bytes(column: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string, treating null as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


@contextmanager
def lean_memory() -> Iterator[None]:
    """Switch Arrow to the system allocator NumPy uses, releasing unused memory on entry and exit.

    Worker processes are reused across tasks, and separate allocators would each retain their peak.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    default_pool.release_unused()
    system_pool.release_unused()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(default_pool)
        system_pool.release_unused()


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str] = ("text",),
    limit: int = 1 << 20,
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``limit`` bytes, excluding their last row."""
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        for start, end in pairwise(
            sizes_to_offsets(run_lengths(sizes_to_offsets(row_bytes)[:-1] // limit))
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, limit: int = 8 << 20
) -> Iterator[pa.Table]:
    """Regroup batches into tables of about ``limit`` bytes without splitting a run of equal keys.

    ``key`` must be a non-null integer column. The caller must ensure that runs are bounded in size.
    """
    buffered, buffered_bytes, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if buffered_bytes >= limit and len(
            new_key_indices := np.flatnonzero(keys != last_key)
        ):
            yield pa.Table.from_batches([*buffered, batch.slice(0, new_key_indices[0])])
            buffered = []
            buffered_bytes = 0
            batch = batch.slice(new_key_indices[0])
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        last_key = keys[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)
