"""Exact Hamming-distance self-join of 64-bit fingerprints using the pigeonring principle.

Split a fingerprint into a ring of m segments. If two fingerprints differ in at most t bits, there
is a segment from which every chain of l consecutive segments differs in at most l * t / m bits (Qin
and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018). With m = t + 1,
the chain's first segment matches exactly, and its second differs in at most one bit.

Candidates are pruned in three steps. Spark shuffles each fingerprint into buckets keyed on the
first two segments. Within a bucket, fingerprints are sorted by the half segments that must match in
the rest of the chain. The remaining pairs must pass the bitwise chain filter before the full check.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from locusflow.functions.literals import array_literal
from locusflow.llm.batches import positions_within_segments, run_lengths, rebatch_by_key
from locusflow.llm.components import LINK_SCHEMA, UnionFind
from locusflow.operators.joins import broadcast_if_small
from locusflow.storage.scratch import stage

_ALL_BITS = 2**64 - 1
_MAX_PAIRS_PER_BATCH = 1 << 19


class Bucketing(NamedTuple):
    """A bucketing scheme for the chains that begin at segment ``start``."""

    start: int
    mask: int
    # Supersets of ``mask``, one per possible placement of the remaining differing bits.
    probes: list[int]


class Ring:
    """Segment masks and chain thresholds for a maximum Hamming distance."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < 32:
            raise ValueError("max_distance must be between 0 and 31")
        self.max_distance = max_distance
        self.size = max_distance + 1
        boundaries = [32 * half // self.size for half in range(2 * self.size + 1)]
        self.halves = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
        self.segments = [
            low | high for low, high in zip(self.halves[::2], self.halves[1::2])
        ]

    def viable(self, start: int, diff_bits: np.ndarray) -> np.ndarray:
        """Return the indices of the XOR values within the threshold at every chain length."""
        candidates = np.arange(len(diff_bits))
        chain_mask = 0
        for length in range(1, self.size):
            chain_mask |= self.segments[(start + length - 1) % self.size]
            threshold = length * self.max_distance // self.size
            candidates = candidates[
                np.bitwise_count(diff_bits[candidates] & chain_mask) <= threshold
            ]
        return candidates

    def close(self, start: int, diff_bits: np.ndarray) -> np.ndarray:
        """Return the indices of the viable XOR values that also pass the full Hamming check."""
        candidates = self.viable(start, diff_bits)
        return candidates[np.bitwise_count(diff_bits[candidates]) <= self.max_distance]

    def bucketings(self) -> list[Bucketing]:
        """Return bucketings such that every close pair matches on a probe at its viable start."""
        placements = list(combinations(self.halves, self.max_distance))
        placement_diffs = np.array(
            [sum(h & -h for h in halves) for halves in placements], np.uint64
        )
        probes = defaultdict(list)
        for start, segment in enumerate(self.segments):
            next_offset = 2 * ((start + 1) % self.size)
            for index in self.viable(start, placement_diffs):
                match_mask = _ALL_BITS - sum(placements[index])
                half = next(
                    h
                    for h in self.halves[next_offset : next_offset + 2]
                    if h & match_mask
                )
                probes[start, segment | half].append(match_mask)
        return [Bucketing(*key, masks) for key, masks in probes.items()]


def _union_close_matches(
    union_find: UnionFind, members: np.ndarray, ring: Ring, start: int, probe: int
) -> None:
    """Union the close fingerprints among the members that match on the ``probe`` bits.

    Each member is compared with neighbours at increasing offsets in both directions within its run.
    Members already in the same component as the run's anchor are skipped, since any unconnected
    pair has at least one endpoint outside that component. A dense group of near-duplicates
    therefore finishes in a few iterations, without an all-pairs comparison.
    """
    fingerprints = union_find.nodes.view(np.uint64)
    members = members[np.argsort(fingerprints[members] & probe)]
    sizes = run_lengths(fingerprints[members] & probe)
    position = positions_within_segments(sizes)
    run_size = np.repeat(sizes, sizes)
    run_start = np.arange(len(members)) - position
    radius = 1
    while (active := run_size >= 2 * radius).any():
        run_start = run_start[active]
        position = position[active]
        run_size = run_size[active]
        nodes = members[run_start + position]
        unmerged = (
            union_find.roots[nodes] != union_find.roots[members[run_start + radius - 1]]
        )
        if not unmerged.any():
            return
        offsets = np.arange(
            radius, radius + min(radius, 1 + _MAX_PAIRS_PER_BATCH // unmerged.sum())
        )
        neighbours = position[unmerged, None] + np.concatenate((offsets, -offsets))
        right = members[
            run_start[unmerged, None] + neighbours % run_size[unmerged, None]
        ].ravel()
        left = np.repeat(nodes[unmerged], neighbours.shape[1])
        matches = ring.close(start, fingerprints[left] ^ fingerprints[right])
        union_find.merge(left[matches], right[matches])
        radius += len(offsets)


def _link_cells(
    ring: Ring, bucketings: list[Bucketing], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        fingerprints = batch["fingerprint"].to_numpy()
        bucketing_ids = batch["bucketing"].to_numpy()
        union_find = UnionFind(fingerprints)
        for bucketing_id in np.unique(bucketing_ids):
            members = union_find.index(
                np.unique(fingerprints[bucketing_ids == bucketing_id])
            )
            for probe in bucketings[bucketing_id].probes:
                _union_close_matches(
                    union_find, members, ring, bucketings[bucketing_id].start, probe
                )
        yield union_find.links()


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = 1_000_000
) -> DataFrame:
    """Return links with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values. A skewed bucket
    with more than ``block_size`` rows is split into blocks, and each pair of blocks is compared in
    its own cell, so no pair is missed and no task holds more than about two blocks.

    A distance of 4 requires 10 bucketings and 210 probes of about 38 bits. Each additional bit of
    distance nearly quadruples the number of probes.
    """
    ring = Ring(max_distance)
    bucketings = ring.bucketings()
    masks = np.array([bucketing.mask for bucketing in bucketings], np.uint64).view(
        np.int64
    )
    bucketed = fingerprints.select(
        "fingerprint",
        posexplode(array_literal(masks, "long")).alias("bucketing", "mask"),
    ).withColumn("bucket", col("fingerprint").bitwiseAND(col("mask")))
    skewed_buckets = stage(
        bucketed.groupBy("bucketing", "bucket")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )

    num_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    cell = xxhash64(
        "bucketing", "bucket", least(block_id, "other"), greatest(block_id, "other")
    )
    return (
        bucketed.join(
            broadcast_if_small(skewed_buckets), ["bucketing", "bucket"], "left"
        )
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(cell.alias("cell"), "bucketing", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("bucketing", "cell")
        .mapInArrow(partial(_link_cells, ring, bucketings), LINK_SCHEMA)
    )
