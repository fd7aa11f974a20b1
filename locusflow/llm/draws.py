"""Deterministic random sampling as column expressions.

All randomness is derived from a ``key``, so task retries reproduce the same values, and rows that
need the same sample can compute it independently without a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

# By Bernstein's inequality, outcomes this far from the mean are too rare to sample with 53 bits.
_DEVIATIONS, _MARGIN = 9, 26
_SWAP_ROUNDS = 96


def _uniform(*key: Column) -> Column:
    return shiftrightunsigned(xxhash64(*key), 11) / 2**53


def sample_hypergeometric(
    total: Column, marked: Column, drawn: Column, key: Column
) -> Column:
    """Sample the number of ``marked`` items in ``drawn`` draws from ``total`` without replacement.

    Uses weighted reservoir sampling: outcomes are scanned in ascending order, and each replaces the
    current choice with probability equal to its share of the cumulative mass. This needs only the
    ratios of adjacent probabilities, and the step count grows with the square root of the counts.
    """

    def sample(params: Column) -> Column:
        unmarked = params.total - params.marked
        fraction = params.drawn / greatest(params.total, lit(1))
        stddev_bound = sqrt(least(params.marked, unmarked) * fraction * (1 - fraction))
        mean = params.marked * fraction
        max_deviation = _DEVIATIONS * stddev_bound + _MARGIN
        lower = greatest(lit(0), params.drawn - unmarked, floor(mean - max_deviation))
        upper = least(params.marked, params.drawn, ceil(mean + max_deviation))

        def update_reservoir(acc: Column, x: Column) -> Column:
            unmarked_remaining = unmarked - params.drawn + x
            unmarked_drawn = params.drawn - x
            prev_pmf_ratio = (
                x / (params.marked - x + 1) * unmarked_remaining / (unmarked_drawn + 1)
            )
            # Cumulative mass relative to the current outcome: P(X <= x) / P(X = x).
            mass = 1 + acc.mass * prev_pmf_ratio
            choice = when(_uniform(params.key, x) * mass < 1, x).otherwise(acc.choice)
            return struct(choice.alias("choice"), mass.alias("mass"))

        initial = struct(lit(0).cast("long").alias("choice"), lit(0.0).alias("mass"))
        return aggregate(sequence(lower, upper), initial, update_reservoir).choice

    # Bind the arguments in a struct so that they are evaluated once rather than at every step.
    arguments = {"total": total, "marked": marked, "drawn": drawn, "key": key}
    params = struct(
        *(value.cast("long").alias(name) for name, value in arguments.items())
    )
    return transform(array(params), sample)[0]


def permute_index(position: Column, size: Column, key: Column) -> Column:
    """Map ``position`` through a pseudorandom permutation of ``[0, size)``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs up the indices,
    and one hash bit per pair decides whether they are swapped. No sort is required.
    """

    def swap_or_not(index: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - index, size)
        return when(
            xxhash64(key, round_num, greatest(index, partner)) < 0, partner
        ).otherwise(index)

    rounds = sequence(lit(1), lit(_SWAP_ROUNDS))
    return aggregate(rounds, position.cast("long"), swap_or_not)
