"""64-bit hash keys for word n-grams, computed identically in Spark expressions and in NumPy.

An n-gram's key is the rotated key of its first n - 1 words, XORed with the XXH64 of its last word.
"""

from collections.abc import Iterable, Sequence
from itertools import chain, repeat

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

# Matches the seed used by Spark's ``xxhash64``.
_SEED = 42
_ROTATION = 21


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    return np.fromiter(map(xxh64_intdigest, strings, repeat(_SEED)), np.uint64)


def hash_words(texts: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of all texts as one flat array, and the word count of each text."""
    return hash_strings(chain.from_iterable(texts)), np.fromiter(
        map(len, texts), np.int64
    )


def ngram_keys(
    hashes: np.ndarray, order: int, initial_keys: np.ndarray | None = None
) -> np.ndarray:
    """Compute the key of the n-gram ending at each word, in row n - 1, for n up to ``order``.

    ``initial_keys`` holds the key of the empty n-gram at each position and defaults to 0. Keys of
    n-grams that would begin before the start of their text are invalid; the caller must drop them.
    """
    keys = np.empty((order, len(hashes)), np.uint64)
    prefix_keys = np.zeros_like(hashes) if initial_keys is None else initial_keys
    for row in keys:
        row[:] = (prefix_keys << _ROTATION | prefix_keys >> (64 - _ROTATION)) ^ hashes
        prefix_keys = np.roll(row, 1)
    return keys


def _rotate_left(key: Column, times: int) -> Column:
    bits = times * _ROTATION % 64
    return (
        shiftleft(key, bits).bitwiseOR(shiftrightunsigned(key, 64 - bits))
        if bits
        else key
    )


def ngram_key_from_hashes(hash_cols: Sequence[str], initial_key_col: str) -> Column:
    """Compute the key of the n-gram whose word hashes are in ``hash_cols``."""
    key = _rotate_left(col(initial_key_col), len(hash_cols))
    for n_rotations, hash_col in enumerate(reversed(hash_cols)):
        key = key.bitwiseXOR(_rotate_left(col(hash_col), n_rotations))
    return key


def key_of_words(words: Column) -> Column:
    """Compute the n-gram key of an array of words."""
    initial_key = lit(0).cast("long")
    return aggregate(
        words,
        initial_key,
        lambda acc, word: _rotate_left(acc, 1).bitwiseXOR(xxhash64(word)),
    )
