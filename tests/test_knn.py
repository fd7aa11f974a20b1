import numpy as np
import pytest

from locusflow.functions.literals import create_local_dataframe
from locusflow.models.knn import NeighbourClassifier
from locusflow.operators.joins import BROADCAST_LIMIT_OPTION
from locusflow.operators.patterns import count_patterns
from locusflow.plans import classifiers
from locusflow.settings import DEFAULTS, Settings
from locusflow.storage.scratch import stage
from tests import brute_force
from tests.examples import CLASSES
from tests.support import (
    add_file,
    assert_same_rows,
    run_sql,
    session_options,
    sorted_tuples,
)

K_VALUES = DEFAULTS.neighbour_counts


def expected_votes(cellids, queries, x, y, k_values):
    votes = brute_force.neighbour_votes(queries, x, y, np.ones(len(y)), k_values)
    return [
        (
            cellid,
            k,
            int(radius),
            int(votes0),
            int(votes1),
            CLASSES[int(votes1 >= votes0)],
        )
        for k in k_values
        for cellid, radius, votes0, votes1 in zip(cellids, *votes[k])
    ]


def test_knn_votes_match_brute_force(spark, dense):
    expected = expected_votes(
        dense.cellids[dense.test], dense.x[dense.test], *dense.training, K_VALUES
    )
    assert_same_rows(classifiers.knn_predict(spark, dense.data_dir), expected)


def test_untuned_prediction_uses_15_neighbours(spark, odd_dir):
    dataset = brute_force.Encoded(odd_dir)
    votes = expected_votes(
        dataset.cellids[dataset.test], dataset.x[dataset.test], *dataset.training, [15]
    )
    expected = [
        (vote[0], CLASSES[label], vote[-1])
        for vote, label in zip(votes, dataset.y[dataset.test])
    ]
    assert_same_rows(classifiers.approx_knn_predict(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "limit", [10**9, 2 * 10**6], ids=["triples broadcast", "triples shuffled"]
)
def test_tuning_curve_matches_per_resample_brute_force(spark, odd_dir, limit):
    dataset = brute_force.Encoded(odd_dir)
    expected = brute_force.tuning_curve(*dataset.training, dataset.draws, K_VALUES)
    with session_options(spark, {BROADCAST_LIMIT_OPTION: str(limit)}):
        assert_same_rows(classifiers.knn_tuning_curve(spark, odd_dir), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("highest", [1023, 2**31 - 1])
def test_predict_handles_duplicates_empty_sets_high_ranks_and_oversized_k(
    spark, highest
):
    ranks = np.array([1, 2, 3, 4, 5, 6, 7, 8, 9, 512, highest - 1, highest])
    rng = np.random.default_rng(5)
    x = np.array([rng.permutation(12) < size for size in list(range(7)) * 8]).astype(
        int
    )
    x = np.vstack([x, np.repeat(x[6:7], 30, axis=0), 1 - x[6:7]])
    y = rng.integers(0, 2, len(x))
    rows = [(i, ranks[flags == 1].tolist(), int(y[i])) for i, flags in enumerate(x)]
    encoded_df = create_local_dataframe(
        spark, rows, "id int, features array<int>, label int"
    )

    k_values = [1, 4, 40, 1000]
    classifier = NeighbourClassifier(CLASSES, k_values, highest)
    predictions_df = classifier.predict(
        encoded_df, stage(count_patterns(encoded_df.filter("id >= 14")))
    )
    actual_df = predictions_df.select(
        "id", "k", "radius", "votes0", "votes1", "predicted_descent"
    )
    assert_same_rows(
        actual_df, expected_votes(range(len(x)), x, x[14:], y[14:], k_values)
    )


def test_knn_votes_match_brute_force_with_2000_features(spark, tmp_path):
    rng = np.random.default_rng(6)
    allele_codes = np.where(
        rng.random((1200, 6)) < 0.4,
        rng.integers(3, size=6),
        rng.integers(9000, size=(1200, 6)),
    )
    typings = [
        [f"{code // 100:02d}:{code % 100:02d}" for code in row] for row in allele_codes
    ]
    add_file(
        tmp_path,
        "raw_cells",
        [(str(i), CLASSES[i % 2], *row) for i, row in enumerate(typings)],
    )

    ranks = {
        row[0]: row[3] for row in sorted_tuples(run_sql("carrier_frequency", tmp_path))
    }
    assert len(ranks) > 2000
    x = np.zeros((1200, len(ranks) + 1), int)
    y = np.arange(1200) % 2
    is_test = np.zeros(1200, bool)
    for cellid, _, _, allele, in_test in sorted_tuples(
        run_sql("split_slots", tmp_path)
    ):
        x[int(cellid), ranks.get(allele, 0)], is_test[int(cellid)] = 1, in_test
    x = x[:, 1:2001]
    train = x.any(axis=1) & ~is_test
    test = x.any(axis=1) & is_test
    expected = expected_votes(
        [*map(str, np.flatnonzero(test))], x[test], x[train], y[train], K_VALUES
    )
    votes_df = classifiers.knn_predict(
        spark, str(tmp_path), Settings(vocabulary_size=2000)
    )
    assert_same_rows(votes_df, expected)
