import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from locusflow.functions.literals import create_local_dataframe
from locusflow.llm import pigeonring
from locusflow.llm.components import LINK_SCHEMA, UnionFind, find_component_roots
from locusflow.llm.pigeonring import Ring, find_spanning_links
from locusflow.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    connected_components,
    make_documents,
    random_text,
)
from tests.support import assert_same_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in bits))


def close_groups(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return connected_components(
        fingerprints,
        (p for p in pairs if ((p[0] ^ p[1]) % 2**64).bit_count() <= max_distance),
    )


def flip_random_bits(rng, value, count, bits=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(bits, count))


def make_corpus():
    words = random_text("base", 400).split()
    edited = [(n, " ".join(["CHANGED"] * n + words[n:])) for n in range(0, 60, 2)]
    return [
        *edited,
        *((100 + n, random_text(n % 7, 50)) for n in range(20)),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def expected():
    """Return (doc_id, text, fingerprint, group) for each corpus row, computed by brute force."""
    fingerprints = [reference_simhash(text) for _, text in make_corpus()]
    groups = close_groups(set(fingerprints), 4)
    assert len(set(groups.values())) < len(groups)
    return [
        (*row, fingerprint, groups[fingerprint])
        for row, fingerprint in zip(make_corpus(), fingerprints)
    ]


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_every_pair_within_distance_matches_a_probe_and_passes_chain_filter(distance):
    rng = random.Random(distance)
    ring = Ring(distance)
    bit_ranges = [range(64), range(20, 34), [*range(6), *range(58, 64)]]
    differences = np.array(
        [
            flip_random_bits(rng, 0, rng.randint(0, distance), rng.choice(bit_ranges))
            for _ in range(5000)
        ],
        np.uint64,
    )
    matched = set()
    for start, mask, probes in ring.bucketings():
        assert all(probe & mask == mask for probe in probes)
        matches_probe = ((differences[:, None] & np.array(probes, np.uint64)) == 0).any(
            axis=1
        )
        matched |= {
            index for index in ring.close(start, differences) if matches_probe[index]
        }
    assert len(matched) == len(differences)


def test_chain_filter_prunes_distant_pairs_that_share_a_segment():
    ring, rng = Ring(4), random.Random(0)
    differences = np.array(
        [rng.getrandbits(64) & ~ring.segments[0] for _ in range(10**4)], "u8"
    )
    assert len(ring.viable(0, differences)) == 0


def test_dense_cluster_is_merged_without_all_pairs_comparison(monkeypatch):
    ring, comparison_counts = Ring(4), []
    original_close = ring.close
    monkeypatch.setattr(
        ring,
        "close",
        lambda s, pairs: comparison_counts.append(len(pairs))
        or original_close(s, pairs),
    )
    union_find = UnionFind(np.arange(2**14) << 40)
    for start, _, probes in ring.bucketings():
        for probe in probes:
            pigeonring._union_close_matches(
                union_find, np.arange(2**14), ring, start, probe
            )
    assert not union_find.roots.any()
    assert sum(comparison_counts) < 50 * 2**14


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("block_size", [25, 10**6])
def test_spanning_links_match_brute_force_components(spark, block_size):
    rng, fingerprints = random.Random(1), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(15):
            fingerprints.add(
                to_signed_int64(
                    value := flip_random_bits(rng, value, rng.randint(3, 5))
                )
            )
    fingerprints |= {
        to_signed_int64(flip_random_bits(rng, 2**63, 7, range(30, 56)))
        for _ in range(300)
    }
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    roots = find_component_roots(find_spanning_links(fingerprints_df, 4, block_size))
    assert_same_rows(
        roots,
        [pair for pair in close_groups(fingerprints, 4).items() if pair[0] != pair[1]],
    )


@pytest.mark.usefixtures("as_if_large")
def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    links = [sorted(pair, reverse=True) for pair in zip(path, path[1:])]
    links += [(node, 1000) for node in range(1001, 1200)]
    expected = [(node, 0) for node in range(1, 100)] + links[99:]
    assert_same_rows(
        find_component_roots(create_local_dataframe(spark, links, LINK_SCHEMA)),
        expected,
    )


def test_near_duplicate_groups_match_brute_force(spark, expected):
    def min_doc_id(group):
        return min(
            (r[0] for r in expected if r[3] == group and r[0] is not None), default=None
        )

    assert_same_rows(
        near_duplicate_groups(make_documents(spark, make_corpus())),
        [
            (doc_id, fingerprint, min_doc_id(group))
            for doc_id, _, fingerprint, group in expected
        ],
    )


def test_drop_near_duplicates_keeps_only_first_row_per_group(spark, expected):
    first_by_group = {}
    for doc_id, text, _, group in sorted(
        expected, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        first_by_group.setdefault(group, (doc_id, text))
    docs = make_documents(spark, make_corpus())
    deduplicated = drop_near_duplicates(docs)
    assert_same_rows(deduplicated.select("doc_id", "text"), first_by_group.values())
    assert_preserves_columns(deduplicated, docs)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()
