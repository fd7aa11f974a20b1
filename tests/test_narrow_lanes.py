import re
from itertools import combinations

import numpy as np
import pytest

from locusflow.functions.literals import create_local_dataframe
from locusflow.models.knn import NeighbourClassifier
from locusflow.operators import neighbourhoods
from locusflow.plans import classifiers
from locusflow.storage.scratch import stage
from tests import brute_force
from tests.examples import CLASSES
from tests.support import assert_same_rows, get_executed_plan
from tests.test_knn import K_VALUES


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of each DataFrame a search stages, near-search stages first."""
    captured = []
    monkeypatch.setattr(
        neighbourhoods,
        "stage",
        lambda df: captured.append(get_executed_plan(df)) or stage(df),
    )
    return captured


def count_weight_words_per_label(plan):
    return len(set(re.findall(r"partial_sum\(weights0_(\d+)", plan)))


def test_near_search_keeps_rows_narrow_and_votes_exact_with_large_weights(spark, plans):
    feature_sets = [
        list(subset)
        for size in range(1, 7)
        for subset in combinations(range(1, 9), size)
    ]
    x = np.array([np.isin(range(1, 9), features) for features in feature_sets]).astype(
        int
    )
    num_lanes, k_values = 6, [1, 9, 29]
    counts = np.random.default_rng(8).integers(0, 3, (len(x), 2, num_lanes))
    counts[[3, 40, 120, 200, 245], [0, 1, 0, 1, 1], [0, 3, 5, 3, 2]] = (
        8191,
        8192,
        10**9,
        5000,
        8160,
    )
    rows = [
        (features, *label_counts)
        for features, label_counts in zip(feature_sets, counts.tolist())
    ]
    patterns_df = create_local_dataframe(
        spark, rows, "features array<int>, n0 array<long>, n1 array<long>"
    )
    queries = [
        (i, lane, features)
        for i, features in enumerate(feature_sets)
        for lane in {i % num_lanes, i % 4}
    ]
    queries_df = create_local_dataframe(
        spark, queries, "id int, lane int, features array<int>"
    )

    votes_df = NeighbourClassifier(CLASSES, k_values, 8).predict_lanes(
        queries_df, stage(patterns_df), num_lanes
    )
    training = np.repeat(x, 2, axis=0), np.tile([0, 1], len(x))
    lane_weights = counts.reshape(-1, num_lanes).T
    reference_votes = [
        brute_force.neighbour_votes(x, *training, weights, k_values)
        for weights in lane_weights
    ]
    expected = [
        (i, lane, k, *(int(values[i]) for values in reference_votes[lane][k]))
        for i, lane, _ in queries
        for k in k_values
    ]
    assert_same_rows(
        votes_df.select("id", "lane", "k", "radius", "votes0", "votes1"), expected
    )
    assert count_weight_words_per_label(plans[0]) == 2


def test_tuning_counts_each_vote_once_on_counter_overflow(
    spark, dense, plans, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "_NEAR_MOST", 15)
    expected = brute_force.tuning_curve(*dense.training, dense.draws, K_VALUES)
    assert_same_rows(classifiers.knn_tuning_curve(spark, dense.data_dir), expected)
    assert count_weight_words_per_label(plans[0]) == 3
