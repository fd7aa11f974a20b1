"""Score texts against an n-gram weight table that may be too large for a single machine.

The table is joined by key, one shard at a time. Only a bounded number of its most frequent keys
are broadcast and looked up map-side. This keeps most occurrences, including all hot keys, out of
the shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from locusflow.llm.bands import top_score_filter
from locusflow.llm.batches import split_batches_by_bytes, sizes_to_offsets
from locusflow.llm.bloom import bloom_filter, might_contain, shared_with_tasks
from locusflow.storage.scratch import stage, workspace

MAX_COPIED_KEYS = 1 << 20
_KEYS_PER_SHARD = 1 << 22
# A text's rare keys are stored in one column per shard, bucketed by their lowest bits.
_RARE_KEY_COLUMNS = [f"rare_keys_{shard}" for shard in range(4)]


class NgramOccurrences(NamedTuple):
    """The n-grams of a batch of texts, ordered by text."""

    keys: np.ndarray
    # For each key, the index of its text in the batch.
    owners: np.ndarray
    # Per-text integer counts, such as ``n_tokens``, keyed by column name.
    tallies: dict[str, np.ndarray]


def _sum_frequent_weights(
    occurrences_in: Callable[[pa.RecordBatch], NgramOccurrences],
    frequent: Broadcast,
    sieve: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    weight_arrays = dict(frequent.value)
    key_index = pd.Index(weight_arrays.pop("key"))
    for batch in split_batches_by_bytes(batches):
        keys, text_indices, counts = occurrences_in(batch)
        if sieve is not None:
            maybe_present = might_contain(sieve.value, keys)
            keys = keys[maybe_present]
            text_indices = text_indices[maybe_present]
        positions = key_index.get_indexer(keys.view(np.int64))
        is_frequent = positions >= 0
        result = batch.drop_columns("text")
        for name, values in counts.items():
            result = result.append_column(name, pa.array(values, pa.int64()))
        for name, weights in weight_arrays.items():
            sums = np.bincount(
                text_indices[is_frequent], weights[positions[is_frequent]], len(batch)
            )
            result = result.append_column(name, pa.array(sums, pa.float64()))
        keys = keys[~is_frequent].view(np.int64)
        text_indices = text_indices[~is_frequent]
        for shard, name in enumerate(_RARE_KEY_COLUMNS):
            in_shard = keys % len(_RARE_KEY_COLUMNS) == shard
            offsets = sizes_to_offsets(
                np.bincount(text_indices[in_shard], minlength=len(batch))
            )
            result = result.append_column(
                name, pa.ListArray.from_arrays(offsets, keys[in_shard])
            )
        yield result


def _sum_rare_weights(
    rows: DataFrame, weights: DataFrame, sum_exprs: list[Column]
) -> Iterator[DataFrame]:
    """Join the rows' rare keys to ``weights`` and yield the per-row sums for each key shard.

    A large join is split into a few shards that run sequentially, so only one shard's shuffle data
    is on disk at a time.
    """
    [n_occurrences] = rows.agg(
        zeroifnull(F.sum(sum(map(size, _RARE_KEY_COLUMNS))))
    ).first()
    n_shards = min(
        1 << (n_occurrences // _KEYS_PER_SHARD).bit_length(), len(_RARE_KEY_COLUMNS)
    )
    for shard in range(n_shards):
        keys = rows.select(
            "serial", explode(concat(*_RARE_KEY_COLUMNS[shard::n_shards])).alias("key")
        )
        shard_weights = weights.where(pmod("key", lit(n_shards)) == shard)
        yield keys.join(shard_weights, "key").groupBy("serial").agg(*sum_exprs)


def sum_weights(
    texts: DataFrame,
    occurrences_in: Callable[[pa.RecordBatch], NgramOccurrences],
    weights: DataFrame,
    count_columns: Sequence[str] = ("n_tokens",),
    mostly_absent: bool = False,
) -> DataFrame:
    """Replace each row's ``text`` with ``count_columns`` and the sums of its n-gram weights.

    ``weights`` is a materialized table with a unique ``key``, a positive ``frequency`` and the
    double columns to sum. Keys missing from it contribute nothing. If many keys are missing, set
    ``mostly_absent`` to drop them with a Bloom filter before the join.
    """
    weight_columns = [
        name for name in weights.columns if name not in ("key", "frequency")
    ]
    sum_exprs = [F.sum(name).alias(name) for name in weight_columns]
    frequency = col("frequency")
    repeated = weights.where(frequency > 1)
    is_frequent = (frequency > 1) & top_score_filter(
        repeated, frequency, MAX_COPIED_KEYS
    )
    frequent_table = weights.where(is_frequent).select("key", *weight_columns).toArrow()
    frequent_arrays = {
        name: frequent_table[name].to_numpy() for name in frequent_table.column_names
    }

    passthrough_schema = texts.drop("text").schema
    added_fields = [
        *(f"{name} long" for name in count_columns),
        *(f"{name} double" for name in weight_columns),
        *(f"{name} array<long>" for name in _RARE_KEY_COLUMNS),
    ]
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(", ".join(added_fields))]
    )
    with workspace(texts.sparkSession) as materialize:
        with (
            shared_with_tasks(texts.sparkSession, frequent_arrays) as frequent,
            bloom_filter(weights) if mostly_absent else nullcontext() as key_filter,
        ):
            sum_frequent = partial(
                _sum_frequent_weights, occurrences_in, frequent, key_filter
            )
            row_id = monotonically_increasing_id()
            partial_sums = materialize(
                texts.mapInArrow(sum_frequent, schema).withColumn("serial", row_id)
            )
        shard_sums = _sum_rare_weights(
            partial_sums, weights.where(~is_frequent), sum_exprs
        )
        rare_sums = (
            reduce(DataFrame.union, map(materialize, shard_sums))
            .groupBy("serial")
            .agg(struct(*sum_exprs).alias("rare"))
        )
        totals = (
            (col(name) + zeroifnull(f"rare.{name}")).alias(name)
            for name in weight_columns
        )
        joined = partial_sums.join(rare_sums, "serial", "left")
        return stage(joined.select(*passthrough_schema.names, *count_columns, *totals))
