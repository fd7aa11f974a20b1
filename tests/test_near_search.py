from itertools import combinations

import numpy as np
import pytest

from locusflow.functions.literals import create_local_dataframe
from locusflow.models.knn import NeighbourClassifier
from locusflow.operators.joins import bloom_filter_rows
from locusflow.operators.neighbourhoods import SubsetIndex
from locusflow.operators.patterns import count_patterns
from locusflow.storage.scratch import stage
from tests.examples import CLASSES
from tests.support import assert_same_rows, get_executed_plan
from tests.test_knn import expected_votes


@pytest.mark.usefixtures("as_if_large")
def test_near_search_does_not_build_subset_index(spark, monkeypatch):
    monkeypatch.setattr(
        SubsetIndex, "__init__", lambda *_: pytest.fail("all subsets are indexed")
    )
    feature_sets = [
        list(subset) for size in range(7) for subset in combinations(range(1, 9), size)
    ]
    x = np.array([np.isin(range(1, 9), features) for features in feature_sets]).astype(
        int
    )
    y = np.random.default_rng(7).integers(0, 2, len(x))
    rows = zip(range(len(x)), feature_sets, y.tolist())
    encoded_df = create_local_dataframe(
        spark, rows, "id int, features array<int>, label int"
    )

    k_values = [1, 3, 9]
    votes_df = NeighbourClassifier(CLASSES, k_values, 8).predict(
        encoded_df, stage(count_patterns(encoded_df))
    )
    actual_df = votes_df.select(
        "id", "k", "radius", "votes0", "votes1", "predicted_descent"
    )
    assert_same_rows(actual_df, expected_votes(range(len(x)), x, x, y, k_values))


@pytest.mark.usefixtures("as_if_large")
def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    filtered_df = bloom_filter_rows(spark.range(20_000), spark.range(0, 20_000, 10))
    assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
    ids = [row.id for row in filtered_df.collect()]
    assert set(ids) >= set(range(0, 20_000, 10))
    assert len(ids) == len(set(ids)) < 2_100
