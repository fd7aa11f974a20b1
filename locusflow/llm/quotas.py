"""Allocate each source's blocks to shards using a tree of multivariate hypergeometric draws.

Each node covers a range of consecutive shards and tracks their block count per source. The left
child samples its share of those blocks without replacement, and the right child gets the rest. The
shard quotas have the same distribution as after a random shuffle of all blocks, but no block is
read or moved, and every total is exact.

Each multivariate draw decomposes into univariate ones: the count from the first half of the
sources, then how many of those are from the first quarter, and so on. Each source's row stores the
counts along its ``path`` through these splits and recomputes the draws on that path, so sources can
be processed independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    collect_list,
    concat,
    expr,
    get,
    lit,
    shiftright,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from locusflow.functions.barriers import compute_once
from locusflow.functions.literals import array_literal
from locusflow.llm.draws import sample_hypergeometric
from locusflow.operators.joins import lookup_join
from locusflow.storage.scratch import stage

# The row count doubles at every level, so repartition after this many levels.
_LEVELS_PER_SHUFFLE = 6


def _with_ancestor_counts(sources: DataFrame, depth: int) -> DataFrame:
    """Add ``path``: the block counts from the root (all sources) down to the source itself."""
    ancestors = sources.selectExpr(
        "rank", "blocks", f"explode(sequence(0, {depth})) AS height"
    ).withColumn("ancestor", expr("shiftright(rank, height)"))
    totals = stage(
        ancestors.groupBy("height", "ancestor").agg(F.sum("blocks").alias("total"))
    )
    return (
        lookup_join(ancestors, totals, ["height", "ancestor"])
        .groupBy("rank", "blocks")
        .agg(sort_array(collect_list("total"), asc=False).alias("path"))
    )


def _sample_left_counts(depth: int, seed: int) -> Column:
    """Sample how much of each count in ``path`` goes to a node's left child."""

    def draw_next(acc: Column, step: Column) -> Column:
        parent_count = get("path", step - 1)
        child_count = get("path", step)
        num_draws = get(acc, step - 1)
        ancestor = call_function("shiftright", "rank", depth - step)
        is_first = ancestor % 2 == 0
        rng_key = xxhash64(lit(seed), "shard", "span", step, shiftright(ancestor, 1))
        first_draws = sample_hypergeometric(
            parent_count,
            when(is_first, child_count).otherwise(parent_count - child_count),
            num_draws,
            rng_key,
        )
        return concat(
            acc, array(F.abs(when(is_first, 0).otherwise(num_draws) - first_draws))
        )

    initial_counts = array(expr("path[0] * (span DIV 2) DIV span"))
    return aggregate(
        array_literal(range(1, depth + 1), "int"), initial_counts, draw_next
    )


def split_quotas(sources: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Return one row per source and ``shard`` with a nonzero ``quota`` of that source's blocks.

    ``sources`` is a materialized table with a unique zero-based ``rank`` and a ``blocks`` count;
    both are passed through. ``first`` is the sum of the source's quotas in all preceding shards.
    Shard totals differ by at most one block.
    """
    sources = sources.filter("blocks > 0")
    depth = sources.agg(zeroifnull(F.max("rank"))).first()[0].bit_length()
    num_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    children_expr = """inline(array(
        struct(shard, span DIV 2 AS span, first, left AS path),
        struct(shard + span DIV 2 AS shard, span - span DIV 2 AS span,
            first + element_at(left, -1) AS first, zip_with(path, left, (a, b) -> a - b) AS path)
    ))"""

    left_counts = _sample_left_counts(depth, seed)
    nodes = _with_ancestor_counts(sources, depth).selectExpr(
        "*", "0L AS shard", f"{num_shards}L AS span", "0L AS first"
    )
    for level in range((num_shards - 1).bit_length()):
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(num_partitions, "rank", "shard")
        sampled = compute_once(nodes, {"left": left_counts})
        nodes = sampled.selectExpr("rank", "blocks", children_expr).filter(
            "element_at(path, -1) > 0"
        )
    return nodes.selectExpr(
        "rank",
        "blocks",
        "int(shard) AS shard",
        "first",
        "element_at(path, -1) AS quota",
    )
