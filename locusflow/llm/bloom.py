"""A bounded-size Bloom filter that prunes most non-matching keys before a join.

An overloaded filter yields more false positives, which affects performance but never the result.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, expr

from locusflow.storage.scratch import workspace

_MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 6
_MIN_WORDS = 1 << 16

# A key's low bits select a 64-bit word; the six bits at each of these offsets select a bit in it.
_HASH_SHIFTS = (40, 46, 52, 58)


@contextmanager
def shared_with_tasks(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value and destroy it on exit. Materialize dependent DataFrames before exiting."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def bloom_filter(df: DataFrame) -> AbstractContextManager[Broadcast]:
    """Build and broadcast a filter of at most 32 MiB from a materialized table's ``key`` hashes."""
    target_words = 1 << (df.count() // _KEYS_PER_WORD).bit_length()
    words = np.zeros(min(max(target_words, _MIN_WORDS), _MAX_WORDS), np.int64)
    bit_masks = (
        expr(f"shiftleft(1L, int(key >> {shift} & 63))") for shift in _HASH_SHIFTS
    )
    by_word = df.groupBy(
        col("key").bitwiseAND(len(words) - 1).cast("int").alias("word")
    )
    with workspace(df.sparkSession) as materialize:
        nonzero_words = materialize(
            by_word.agg(bit_or(reduce(Column.bitwiseOR, bit_masks)).alias("bits"))
        ).toArrow()
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return shared_with_tasks(df.sparkSession, words.view(np.uint64))


def might_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Check whether each unsigned key may be present in the Bloom filter."""
    word = words[(keys & (len(words) - 1)).view(np.int64)]
    bits = (word >> (keys >> shift & 63) for shift in _HASH_SHIFTS)
    return (reduce(np.bitwise_and, bits) & 1).astype(bool)
