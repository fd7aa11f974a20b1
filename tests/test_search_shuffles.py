import re
from itertools import combinations

import numpy as np
import pytest

from locusflow.functions.lanes import PackedCounters
from locusflow.functions.literals import create_local_dataframe
from locusflow.models.knn import NeighbourClassifier
from locusflow.operators import neighbourhoods, patterns, ranking
from locusflow.plans.study import Study
from locusflow.storage.scratch import stage
from tests.examples import CLASSES
from tests.support import assert_same_rows, get_executed_plan
from tests.test_knn import expected_votes

WEIGHTED_FEATURES_SCHEMA = "features array<int>, weights0_0 long, weights1_0 long"


def test_search_stops_early_for_queries_near_frequent_patterns(spark, monkeypatch):
    captured = []
    original_near_weights = neighbourhoods._near_weights
    monkeypatch.setattr(
        neighbourhoods,
        "_near_weights",
        lambda *args: captured.append(original_near_weights(*args)) or captured[-1],
    )
    feature_sets = [
        list(subset) for size in range(7) for subset in combinations(range(1, 9), size)
    ]
    feature_sets += [[1, 2, 3, 4, 5]] * 9 + [
        [2, 3, 4, 5, 6],
        [3, 4, 5, 6, 7],
        [7, 8],
    ] * 4
    x = np.array(
        [np.isin(range(1, 9), feature_set) for feature_set in feature_sets]
    ).astype(int)
    y = np.random.default_rng(11).integers(0, 2, len(x))
    rows = zip(range(len(x)), feature_sets, y.tolist())
    encoded_df = create_local_dataframe(
        spark, rows, "id int, features array<int>, label int"
    )
    training_df = stage(patterns.count_patterns(encoded_df))
    k_values = [1, 3, 9]
    classifier = NeighbourClassifier(CLASSES, k_values, 8)

    votes_df = classifier.predict(encoded_df, training_df)
    actual_df = votes_df.select(
        "id", "k", "radius", "votes0", "votes1", "predicted_descent"
    )
    assert_same_rows(actual_df, expected_votes(range(len(x)), x, x, y, k_values))

    for features, radius in ([1, 2, 3, 4, 5], 0), ([2, 3, 4, 5, 6, 7], 1):
        classifier.predict(
            create_local_dataframe(spark, [(features,)], "features array<int>"),
            training_df,
        )
        assert (
            len(features) + max(row.offset for row in captured[-1].collect()) == radius
        )


@pytest.mark.usefixtures("as_if_large")
def test_triple_shared_by_small_sets_tightens_far_search_bound(spark):
    training_df = create_local_dataframe(
        spark,
        [([1, 2, 3, rank], 1, 0) for rank in range(7, 12)],
        WEIGHTED_FEATURES_SCHEMA,
    )
    schema = "query long, features array<int>, cases array<long>, first_radius long"
    queries_df = create_local_dataframe(
        spark, [(0, [1, 2, 3, 4, 5, 6], [1], 3)], schema
    )
    index = neighbourhoods.SubsetIndex(training_df, PackedCounters(1, 5), 11, 2)
    assert index._with_reach(queries_df, 5).first().reach == 4 - 2 * 3


def test_bootstrap_shuffles_each_pattern_as_one_packed_integer(
    spark, small_dir, monkeypatch
):
    study, plans = Study.load(spark, small_dir), []
    training_df = study.stored_features.filter("NOT is_test").drop("is_test")
    monkeypatch.setattr(
        ranking, "stage", lambda df: plans.append(get_executed_plan(df)) or stage(df)
    )
    assert sorted(study.bootstrap.select(training_df.columns).collect()) == sorted(
        training_df.collect()
    )
    assert re.search(
        r"Exchange rangepartitioning.*\n.*Project .* AS features_0#", plans[0]
    )


@pytest.mark.parametrize("highest", [6, 127, 128, 2**31 - 1])
def test_pattern_codec_round_trips_features_and_label(spark, highest):
    ranks = [1, 2, 3, 4, highest - 1, highest]
    rows = [
        (size % 2, list(subset))
        for size in range(7)
        for subset in combinations(ranks, size)
    ]
    codec = patterns.PatternCodec(highest)
    packed_df = codec.pack(
        create_local_dataframe(spark, rows, "label int, features array<int>")
    )
    assert (len(packed_df.columns) == 1) == (highest <= 127)
    assert sorted(map(tuple, codec.unpack(packed_df).collect())) == sorted(rows)


@pytest.mark.parametrize("most", [1, 15, 2**13 - 1, 10**8])
def test_squeeze_is_lossless_and_trailing_words_are_zero_for_small_counters(
    spark, most
):
    packer = PackedCounters(27, most)
    rng = np.random.default_rng(12)
    counters = [
        (rng.integers(0, max_value + 1, 27).tolist(),)
        for max_value in (min(most, 7), most)
    ]
    words = [
        f"({word})" for word in packer.pack([f"counters[{lane}]" for lane in range(27)])
    ]
    squeezed_exprs = {f"sent{i}": sql for i, sql in enumerate(packer.squeeze(words))}
    squeezed_df = create_local_dataframe(
        spark, counters, "counters array<long>"
    ).selectExpr(
        "counters", *(f"{sql} AS {name}" for name, sql in squeezed_exprs.items())
    )
    unpacked_exprs = packer.unpack(packer.unsqueeze(list(squeezed_exprs)))
    rows = squeezed_df.selectExpr(
        "counters", f"array({', '.join(unpacked_exprs)})", *squeezed_exprs
    ).collect()
    assert [row[1] for row in rows] == [values for (values,) in counters]
    assert not any(rows[0][-len(words) :])
