"""Skew-tolerant joins between a large table and a smaller lookup table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from locusflow.functions.conditions import all_of, any_of
from locusflow.storage.scratch import stage

BROADCAST_LIMIT_OPTION = "spark.locusflow.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
# Per-row overhead in Spark's hash table, including unused capacity.
_BYTES_PER_ROW = 80
_BYTES_PER_VALUE = 8

# Salt hot keys into buckets smaller than a partition, since several may hash to the same partition.
_BUCKETS_PER_PARTITION = 8
_MAX_FREQUENT_KEYS = 500_000

# Blocked Bloom filter of at most 32 million bits; each key sets three bits in one 64-bit word.
_BLOOM_ADDRESS_BITS = 19
_BLOOM_MASK = " | ".join(
    f"(1L << int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)
# At this many keys, the false positive rate is about one third.
BLOOM_FILTER_CAPACITY = 24 << _BLOOM_ADDRESS_BITS


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_OPTION, str(_DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast limit.

    This scans the table, so stage it first. Columns must be numbers, strings or numeric arrays.
    """
    row_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_VALUE * len(table.columns))
    for name, dtype in table.dtypes:
        if dtype == "string":
            row_bytes += zeroifnull(octet_length(name))
        elif dtype.startswith("array"):
            row_bytes += zeroifnull(array_size(name)) * _BYTES_PER_VALUE
    [[total_bytes]] = table.agg(zeroifnull(F.sum(row_bytes))).collect()
    return total_bytes <= broadcast_limit(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits; otherwise a join will shuffle it."""
    return broadcast(table) if fits_broadcast(table) else table


def broadcast_top_rows(table: DataFrame, weight: str) -> DataFrame:
    """Stage a bounded number of a narrow table's top rows by ``weight``, with a broadcast hint."""
    return broadcast(stage(table.orderBy(desc(weight)).limit(_MAX_FREQUENT_KEYS)))


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to the materialized ``keys_df``, avoiding a shuffle if it is small."""
    return rows.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")


def bloom_filter_rows(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key is in ``keys_df``, plus false positives, without shuffling ``rows``.

    The key columns must have the same types on both sides. The broadcast Bloom filter has a bounded
    size, so more keys only increase the false positive rate.
    """
    key_hash = xxhash64(*keys_df.columns).alias("_hash")
    word_index = shiftrightunsigned("_hash", 64 - _BLOOM_ADDRESS_BITS).alias("_address")
    bloom_df = (
        keys_df.select(key_hash)
        .groupBy(word_index)
        .agg(expr(f"bit_or({_BLOOM_MASK}) AS _bits"))
    )
    return (
        rows.select("*", key_hash)
        .select("*", word_index)
        .join(broadcast(stage(bloom_df)), "_address")
        .filter(f"(({_BLOOM_MASK}) & ~_bits) = 0")
        .select(*rows.columns)
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches (see ``bloom_filter_rows``) and definite non-matches.

    Rows with equal keys, including null keys, end up in the same output. Neither is shuffled.
    """
    key_hash = xxhash64(*keys_df.columns).alias("_hash")
    word_index = shiftrightunsigned("_hash", 64 - _BLOOM_ADDRESS_BITS)
    hashes_by_word = keys_df.select(key_hash).groupBy(word_index.alias("_address"))
    bloom_df = broadcast(
        stage(hashes_by_word.agg(expr(f"bit_or({_BLOOM_MASK}) AS _bits")))
    )
    might_contain = (word_index == col("_address")) & expr(
        f"(({_BLOOM_MASK}) & ~_bits) = 0"
    )
    candidates_df, unmatched_df = (
        rows.select("*", key_hash).join(bloom_df, might_contain, how)
        for how in ("semi", "anti")
    )
    return candidates_df.drop("_hash"), unmatched_df.drop("_hash")


def join_on_key_hash(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``rows`` to a broadcast ``table`` on join keys that include a string column.

    Tasks contend on a shared broadcast table unless its join key is a single numeric value. To
    avoid this, join on a hash of the keys and compare the original keys to rule out collisions.
    """
    if any(rows.schema[key].dataType != table.schema[key].dataType for key in keys):
        return rows.join(broadcast(table), list(keys), "left")
    key_aliases = {key: f"_table_{key}" for key in keys}
    # Use between() because Spark would add an equality predicate back into the join key.
    keys_match = all_of(col(a).between(col(b), col(b)) for a, b in key_aliases.items())
    join_condition = (xxhash64(*keys) == xxhash64(*key_aliases.values())) & keys_match
    joined_df = rows.join(
        broadcast(table.withColumnsRenamed(key_aliases)), join_condition, "left"
    )
    return joined_df.drop(*key_aliases.values())


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    column_mappings: Sequence[Mapping[str, str]] = ({},),
) -> DataFrame:
    """Left-join ``rows`` to a staged ``table`` on ``keys``, once per column mapping.

    Each mapping renames the table's columns for one join. A small table is broadcast, so ``rows``
    is not shuffled. Otherwise ``rows`` is shuffled once regardless of the number of mappings, and
    no single task receives all rows of a hot key. With multiple mappings, the table must have one
    row per key.
    """
    can_broadcast = fits_broadcast(table)
    if not can_broadcast and len(column_mappings) > 1:
        return _skew_aware_lookup_join(rows, table, list(keys), column_mappings)
    for mapping in column_mappings:
        lookup_df, join_keys = _rename_lookup_columns(table, keys, mapping)
        if len(column_mappings) > 1:
            rows = join_on_key_hash(rows, lookup_df, join_keys)
        elif can_broadcast:
            rows = rows.join(broadcast(lookup_df), join_keys, "left")
        else:
            rows = _salted_join(rows, lookup_df, join_keys)
    return rows


def _rename_lookup_columns(
    table: DataFrame, keys: Sequence[str], mapping: Mapping[str, str]
) -> tuple[DataFrame, list[str]]:
    lookup_df = table.toDF(*(mapping.get(column, column) for column in table.columns))
    return lookup_df, [mapping.get(key, key) for key in keys]


def _skew_aware_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    column_mappings: Sequence[Mapping[str, str]],
) -> DataFrame:
    """Broadcast the lookup rows for hot keys and use a shuffle join only for the remaining keys."""
    value_columns = [name for name in table.columns if name not in keys]
    indexed_df = stage(rows.withColumn("_row", monotonically_increasing_id()))
    key_structs = (
        struct(
            lit(i).alias("_use"),
            *(col(mapping.get(key, key)).alias(key) for key in keys),
        )
        for i, mapping in enumerate(column_mappings)
    )
    probe_df = indexed_df.select("_row", inline(array(*key_structs))).dropna(
        subset=keys
    )
    hot_lookup_df = stage(
        table.join(
            _find_hot_keys(probe_df, keys, _MAX_FREQUENT_KEYS), keys, "left_semi"
        )
    )
    if not fits_broadcast(hot_lookup_df):
        hot_lookup_df = hot_lookup_df.limit(0)

    cold_keys_df = probe_df.join(broadcast(hot_lookup_df), keys, "left_anti")
    cold_values_df = (
        _salted_join(
            cold_keys_df,
            table.select(*keys, struct(*value_columns).alias("_values")),
            keys,
        )
        .groupBy("_row")
        .agg(map_from_entries(collect_list(struct("_use", "_values"))).alias("_rare"))
    )
    joined_df = indexed_df.join(cold_values_df, "_row", "left")
    for i, mapping in enumerate(column_mappings):
        lookup_df, join_keys = _rename_lookup_columns(hot_lookup_df, keys, mapping)
        coalesced_columns = {
            mapping.get(v, v): coalesce(mapping.get(v, v), col("_rare")[i][v])
            for v in value_columns
        }
        joined_df = joined_df.join(broadcast(lookup_df), join_keys, "left").withColumns(
            coalesced_columns
        )
    return joined_df.drop("_row", "_rare")


def _find_hot_keys(rows: DataFrame, keys: list[str], num_buckets: int) -> DataFrame:
    """Return keys with over ``1 / num_buckets`` of the rows, and the number of salts each needs.

    There are fewer than ``num_buckets`` such keys, so the result is safe to broadcast.
    """
    counts = stage(rows.groupBy(keys).count())
    row_fraction = col("count") / counts.agg(F.sum("count")).scalar()
    salt_counts = counts.select(*keys, ceil(row_fraction * num_buckets).alias("_salts"))
    return broadcast(salt_counts.filter(col("_salts") > 1))


def _salted_join(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = _find_hot_keys(rows, keys, _BUCKETS_PER_PARTITION * num_partitions)
    num_salts = coalesce("_salts", lit(1))
    row_hash = xxhash64(*(name for name, dtype in rows.dtypes if "map<" not in dtype))
    # Null keys never match, so those rows can go to any partition.
    salt = when(any_of(map(isnull, keys)), row_hash).otherwise(
        pmod(row_hash, num_salts)
    )
    salted_df = (
        rows.join(hot_keys_df, keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_df = (
        table.join(hot_keys_df, keys, "left")
        .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        .drop("_salts")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], "left").drop(
        "_salt"
    )
