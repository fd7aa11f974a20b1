"""Reproducible train/test splits, cross-validation folds and bootstrap resamples.

All randomness comes from hashing the seed with the sample id or the draw number, so the
results do not depend on partitioning, row order or task retries.
"""

import math
from collections import Counter
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, isnotnull, lit, shiftright

from locusflow.functions.conditions import any_of
from locusflow.functions.hashing import HASH_BITS, seeded_hash
from locusflow.operators.partitions import _HOT_KEY_MIN_COUNT
from locusflow.operators.ranking import add_row_number
from locusflow.storage.scratch import AGG_FALLBACK_THRESHOLD_OPTION, stage

MAX_CUTOFF_CANDIDATES = 10_000
_BITS_PER_PASS = 10
_DRAWS_PER_TASK = 500_000
_SAMPLES_PER_TASK = 700_000
# Draw counters are updated in random order, which is much faster when they fit in the CPU cache.
_SAMPLES_IN_CACHE = 60_000
_PLACES_IN_A_SHORT = 2**16
# 8 bits suffice: a resample of any size draws a given sample 256 times with probability < 1 / 256!.
_COUNT_BITS = 8
_COUNTS_PER_WORD = 7


def stratified_split(
    samples: DataFrame,
    test_fraction: Fraction,
    seed: int,
    max_candidates: int = MAX_CUTOFF_CANDIDATES,
) -> DataFrame:
    """Add ``is_test``, true for exactly ``ceil(test_fraction * n)`` of each descent's n samples.

    The test samples are those that come first in hash order. Finding the cutoff takes a few
    histogram passes over the staged hashes, after which ``is_test`` is a simple comparison: the
    samples are never sorted or shuffled.
    """
    hashed = stage(samples.withColumn("_hash", seeded_hash(seed, "split", "cellid")))
    descent = col("descent")
    hash_value = col("_hash")
    cellid = col("cellid")
    is_test = any_of(
        (descent == label)
        & ((hash_value < cutoff) | ((hash_value == cutoff) & (cellid <= cutoff_id)))
        for label, cutoff, cutoff_id in _find_test_cutoffs(
            hashed, test_fraction, max_candidates
        )
    )
    return hashed.withColumn("is_test", is_test).drop("_hash")


def _find_test_cutoffs(
    hashed: DataFrame, test_fraction: Fraction, max_candidates: int
) -> list[tuple[str, int, str]]:
    """Find each descent's last test sample by radix selection on the leading bits of the hash."""
    candidates, quotas = hashed, Counter()
    for shift in range(HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        leading_bits = shiftright("_hash", shift)
        histogram = sorted(
            candidates.groupBy("descent", leading_bits).count().collect()
        )
        if not quotas:
            for label, _, size in histogram:
                quotas[label] += size
            quotas = {
                label: math.ceil(test_fraction * size) for label, size in quotas.items()
            }

        # Skip buckets that are entirely in the test set; the next bucket contains the cutoff.
        cutoff_buckets = {}
        for label, bits, size in histogram:
            if label in cutoff_buckets:
                continue
            if size >= quotas[label]:
                cutoff_buckets[label] = (bits, size)
            else:
                quotas[label] -= size
        candidates = hashed.filter(
            any_of(
                (col("descent") == label) & (leading_bits == bits)
                for label, (bits, _) in cutoff_buckets.items()
            )
        )
        if all(size <= max_candidates for _, size in cutoff_buckets.values()):
            break

    sorted_candidates = sorted(
        candidates.select("descent", "_hash", "cellid").collect()
    )
    return [
        [sample for sample in sorted_candidates if sample.descent == label][quota - 1]
        for label, quota in quotas.items()
    ]


def stable_split(samples: DataFrame, test_fraction: Fraction, seed: int) -> DataFrame:
    """Add ``is_test`` by hashing the id: sizes are approximate, but assignments never change."""
    threshold = math.ceil(test_fraction * 2**HASH_BITS)
    return samples.withColumn(
        "is_test", seeded_hash(seed, "split", "cellid") < threshold
    )


def mark_holdout(samples: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``is_test``, true for the samples in ``ids``, which may contain duplicates and nulls."""
    holdout = ids.select("cellid").distinct().withColumn("is_test", lit(True))
    return samples.join(holdout, "cellid", "left").withColumn(
        "is_test", isnotnull("is_test")
    )


def stratified_folds(samples: DataFrame, folds: int, seed: int) -> DataFrame:
    """Add a 1-based ``fold``, assigning each descent's samples round-robin in hash order."""
    hashed = samples.withColumn("_hash", seeded_hash(seed, "fold", "cellid"))
    numbered = add_row_number(hashed, ["_hash", "cellid"], "_number", within="descent")
    fold = ((col("_number") - 1) % folds + 1).cast("int")
    return numbered.withColumn("fold", fold).drop("_hash", "_number")


def bootstrap_draws(samples: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Add ``draws``, the sample's count in each resample of n draws with replacement."""
    spark = samples.sparkSession
    numbered = add_row_number(samples, ["cellid"], "_number")
    size = max(numbered.count(), 1)

    num_tasks = _HOT_KEY_MIN_COUNT(spark, size, _SAMPLES_PER_TASK)
    max_hash_agg_keys = int(spark.conf.get(AGG_FALLBACK_THRESHOLD_OPTION)) - 1
    buckets = max(
        num_tasks,
        min(_HOT_KEY_MIN_COUNT(spark, size, _SAMPLES_IN_CACHE), max_hash_agg_keys),
    )
    counter_slots = [
        divmod(resample, _COUNTS_PER_WORD) for resample in range(resamples)
    ]
    words = [f"_counts{word}" for word in range(counter_slots[-1][0] + 1)]
    packed_counts = (
        _draws_by_bucket(spark, size, resamples, seed, buckets)
        .selectExpr(
            "_bucket",
            f"lane DIV {_COUNTS_PER_WORD} AS word",
            f"1L << (lane % {_COUNTS_PER_WORD} * {_COUNT_BITS}) AS one",
            "explode(places) AS _place",
        )
        .groupBy("_bucket", "_place")
        .agg(
            *(
                expr(f"sum(if(word = {i}, one, 0)) AS {name}")
                for i, name in enumerate(words)
            )
        )
    )
    unpack_sql = ", ".join(
        f"int(shiftright(coalesce({words[word]}, 0), {slot * _COUNT_BITS}) & {2**_COUNT_BITS - 1})"
        for word, slot in counter_slots
    )
    # Co-partition the samples with their draw counts so the join does not reshuffle the counts.
    join_keys = _bucket_position_columns("(_number - 1)", size, buckets)
    bucketed = (
        numbered.withColumns(join_keys)
        .drop("_number")
        .repartitionById(buckets, "_bucket")
    )
    joined = bucketed.join(packed_counts.hint("shuffle_hash"), list(join_keys), "left")
    return joined.withColumn("draws", expr(f"array({unpack_sql})")).drop(
        *join_keys, *words
    )


def _bucket_position_columns(
    index_sql: str, size: int, buckets: int
) -> dict[str, Column]:
    """Map a 0-based sample index to its round-robin ``_bucket`` and position in it, ``_place``."""
    position_type = "smallint" if size <= buckets * _PLACES_IN_A_SHORT else "int"
    # A nullable join key would add a null filter before the join, computing every draw twice.
    return {
        "_bucket": expr(f"coalesce(int({index_sql} % {buckets}), 0)"),
        "_place": expr(
            f"{position_type}({index_sql} DIV {buckets} - {_PLACES_IN_A_SHORT // 2})"
        ),
    }


def _draws_by_bucket(
    spark: SparkSession, size: int, resamples: int, seed: int, buckets: int
) -> DataFrame:
    """Generate all bootstrap draws, partitioned by the ``_bucket`` of the drawn sample.

    Each task draws for one resample (``lane``) and emits one array of positions (``places``) per
    bucket. A draw therefore shuffles two bytes, or four for large buckets, instead of a whole row.
    """
    num_chunks = -(-size // _DRAWS_PER_TASK)
    num_tasks = num_chunks * resamples
    chunk_size = -(-size // num_chunks)
    chunk = f"id DIV {resamples}"
    resample = f"int(id % {resamples})"
    first = f"{chunk} * {chunk_size} + 1"
    last = f"least(({chunk} + 1) * {chunk_size}, {size})"
    draws = (
        spark.range(num_tasks, numPartitions=num_tasks)
        .filter(f"{first} <= {size}")
        .selectExpr("id", f"explode(sequence({first}, {last})) AS draw")
    )
    sample_index = seeded_hash(seed, "boot", expr(f"{resample} + 1"), "draw") % size
    # spark.range is already partitioned by id, so each task builds its arrays without a shuffle.
    return (
        draws.select("id", sample_index.alias("drawn"))
        .withColumns(_bucket_position_columns("drawn", size, buckets))
        .groupBy("id", "_bucket")
        .agg(collect_list("_place").alias("places"))
        .selectExpr("_bucket", f"{resample} AS lane", "places")
        .repartitionById(buckets, "_bucket")
    )
