"""Test end-to-end jobs against SQL and brute-force references, and on degenerate cohorts."""

import numpy as np
import pyarrow as pa
import pytest

from locusflow.plans import analysis, classifiers, features, scoring
from locusflow.settings import DEFAULTS, Settings
from locusflow.sources.saved import Outputs
from tests import brute_force
from tests.examples import ASIAN_TYPING, CLASSES, EUROPEAN_TYPING
from tests.plain_python import (
    Cohort,
    parse_alleles,
    count_carriers,
    classify,
    encode,
    fit_shares,
    split_into_folds,
    read_rows,
)
from tests.support import (
    add_file,
    assert_same_rows,
    timestamp_at,
    run_sql,
    sorted_tuples,
)


class Expected:
    """Reference results computed without Spark: which samples each classifier labels correctly."""

    def __init__(self, encoded):
        x, y = encoded.training
        self.curve = brute_force.tuning_curve(
            x, y, encoded.draws, DEFAULTS.neighbour_counts
        )
        [self.k] = [k for k, *_, is_best in self.curve if is_best]
        self.nodes = brute_force.tree(x, y)
        cohort = Cohort(encoded.data_dir)
        model = fit_shares(cohort.training)
        correct_by_id = {
            s.cellid: classify(s, model) == s.descent for s in cohort.samples
        }
        labels = brute_force.predicted_labels(encoded.x, x, y, self.k)
        self.right = {
            method: predicted == encoded.y for method, predicted in labels.items()
        }
        self.right["frequency"] = np.array(
            [correct_by_id[cellid] for cellid in encoded.cellids]
        )


@pytest.fixture(scope="module")
def plain_dir(tmp_path_factory):
    """Generate samples with few enough alleles that the logistic regression optimum is unique."""
    rng = np.random.default_rng(3)
    data_dir = tmp_path_factory.mktemp("plain")

    def draw_typing(label):
        probabilities = np.array([6, 5, 4, 3])[:: 1 - 2 * label] / 18
        return [f"0{number}:01" for number in rng.choice(4, 6, p=probabilities)]

    add_file(
        data_dir,
        "raw_cells",
        [(str(n), CLASSES[n % 2], *draw_typing(n % 2)) for n in range(400)],
    )
    typings = [
        (n, n % 5 or None, timestamp_at(0), timestamp_at(0), *draw_typing(n % 2))
        for n in range(60)
    ]
    typings += [
        (60, 1, None, timestamp_at(0), *["99:99"] * 6),
        (61, 1, None, timestamp_at(0), None, *draw_typing(0)[1:]),
    ]
    add_file(data_dir, "new_typings", typings + typings[::3])
    return str(data_dir)


def accuracy_rows(encoded, is_correct, *constants):
    split_masks = {"train": ~encoded.test, "test": encoded.test}
    return [
        (
            split,
            *constants,
            int(mask.sum()),
            int(is_correct[mask].sum()),
            float(is_correct[mask].mean()),
        )
        for split, mask in split_masks.items()
    ]


def test_evaluations_report_train_and_test_accuracy_and_write_outputs(
    spark, odd_dir, tmp_path
):
    encoded = brute_force.Encoded(odd_dir)
    outputs = Outputs(spark, str(tmp_path))
    expected = Expected(encoded)

    leaf_count = sum(split is None for split, _, _ in expected.nodes.values())
    tree_df = classifiers.tree_evaluation(spark, odd_dir, outputs.path)
    assert_same_rows(
        tree_df, accuracy_rows(encoded, expected.right["tree"], leaf_count)
    )
    assert outputs.read("tree_nodes").count() == len(expected.nodes)

    knn_df = classifiers.knn_evaluation(spark, odd_dir, outputs.path)
    assert_same_rows(knn_df, accuracy_rows(encoded, expected.right["knn"], expected.k))
    assert_same_rows(outputs.read("knn_tuning_curve"), expected.curve)


def test_model_comparison_reports_per_class_counts_on_same_test_set(spark, plain_dir):
    encoded = brute_force.Encoded(plain_dir)
    is_correct = Expected(encoded).right
    class_masks = {
        name: encoded.test & (encoded.y == y) for y, name in enumerate(CLASSES)
    } | {"all": encoded.test}
    expected_rows = [
        (
            name,
            int(mask.sum()),
            *(int(is_correct[m][mask].sum()) for m in analysis.METHODS),
        )
        for name, mask in class_masks.items()
    ]
    assert_same_rows(analysis.model_comparison(spark, plain_dir), expected_rows)


def test_method_accuracies_logistic_evaluation_and_best_k_match_reference(
    spark, plain_dir
):
    encoded = brute_force.Encoded(plain_dir)
    expected = Expected(encoded)
    method_rows = [
        (m, *row)
        for m, is_correct in expected.right.items()
        for row in accuracy_rows(encoded, is_correct)
    ]
    assert_same_rows(analysis.method_accuracies(spark, plain_dir), method_rows)
    logistic_rows = accuracy_rows(encoded, expected.right["logistic"])
    assert_same_rows(classifiers.logistic_evaluation(spark, plain_dir), logistic_rows)
    best_k_rows = [row[:3] for row in expected.curve if row[3]]
    assert_same_rows(classifiers.knn_best_k(spark, plain_dir), best_k_rows)


def test_cross_validation_refits_vocabulary_and_models_per_fold(
    spark, plain_dir, tmp_path
):
    settings = Settings(folds=3, vocabulary_size=4, neighbour_counts=(7,), resamples=2)
    samples = Cohort(plain_dir).samples
    expected_rows = []
    for fold, (training, test) in split_into_folds(samples, settings.folds).items():
        vocabulary = list(count_carriers(training))[: settings.vocabulary_size]
        (_, x_train, y_train), (scored, x_test, y_test) = (
            encode(split, vocabulary) for split in (training, test)
        )
        labels = brute_force.predicted_labels(x_test, x_train, y_train, k=7).values()
        frequency_correct = sum(
            classify(s, fit_shares(training)) == s.descent for s in scored
        )
        correct = [
            *(int((predicted == y_test).sum()) for predicted in labels),
            frequency_correct,
        ]
        expected_rows.append((fold, 7, len(scored), len(test) - len(scored), *correct))
    assert any(row[3] for row in expected_rows)

    result_df = analysis.cross_validate_classifiers(
        spark, plain_dir, str(tmp_path), settings
    )
    assert_same_rows(result_df, expected_rows)
    means = np.mean(
        [np.array(row[4:]) / row[2] for row in expected_rows], axis=0
    ).tolist()
    assert_same_rows(
        Outputs(spark, str(tmp_path)).read("mean_accuracies"),
        zip(analysis.METHODS, means),
    )
    saved = Outputs(spark, str(tmp_path)).read("fold_predictions").collect()
    assert (
        len({row.cellid for row in saved})
        == len(saved)
        == sum(row[2] for row in expected_rows)
    )
    correct_counts = [
        sum(row[f"{m}_descent"] == row.descent for row in saved)
        for m in analysis.METHODS
    ]
    assert correct_counts == np.sum([row[4:] for row in expected_rows], axis=0).tolist()


def test_reloaded_models_match_brute_force_on_new_typings(spark, plain_dir, tmp_path):
    encoded = brute_force.Encoded(plain_dir)
    expected, (x, y) = Expected(encoded), encoded.training
    coefficients = brute_force.logistic(x, y)
    typings = {row["typing_id"]: row for row in read_rows(plain_dir, "new_typings")}

    rows = sorted(
        scoring.classify_new_typings(spark, plain_dir, str(tmp_path)).collect()
    )
    assert [row[:2] for row in rows] == [
        (n, typings[n]["subject_id"]) for n in range(62)
    ]
    assert [row[2:] for row in rows[60:]] == [(0, *[None] * 7), (None,) * 8]
    for row in rows[:60]:
        multi_hot = np.isin(
            encoded.vocabulary, parse_alleles(typings[row.typing_id])
        ).astype(int)
        _, n0, n1 = expected.nodes[brute_force.find_leaf(expected.nodes, multi_hot)]
        votes = brute_force.neighbour_votes(
            multi_hot[None], x, y, np.ones(len(y)), [expected.k]
        )
        _, [votes_0], [votes_1] = votes[expected.k]
        p = 1 / (1 + np.exp(-brute_force.log_odds(coefficients, multi_hot)))
        assert row[2:5] == (multi_hot.sum(), n1 / (n0 + n1), CLASSES[n1 > n0])
        assert row[5:8] == (votes_0, votes_1, CLASSES[int(votes_1 >= votes_0)])
        assert row[8:] == (pytest.approx(p, abs=0.005), CLASSES[int(p >= 0.5)])
    assert_same_rows(spark.read.parquet(str(tmp_path / "typing_predictions")), rows)


def test_wide_feature_tables_share_columns_and_match_multi_hot_encoding(
    spark, dense, tmp_path
):
    features.encode_feature_tables(spark, dense.data_dir, str(tmp_path))
    feature_names = (
        run_sql("top_vocabulary", dense.data_dir)
        .sort_by("rank")["feature_name"]
        .to_pylist()
    )
    wide_df = features.pivot_alleles(spark, dense.data_dir)
    for split, is_test in (("train", False), ("test", True)):
        expected_rows = np.column_stack([dense.cellids, dense.y, dense.x])[
            dense.test == is_test
        ].tolist()
        saved_df = Outputs(spark, str(tmp_path)).read(f"{split}_features")
        assert saved_df.columns == ["cellid", "label", *feature_names]
        assert_same_rows(saved_df, expected_rows)
        assert_same_rows(
            wide_df.filter(wide_df.is_test == is_test).drop("is_test"), expected_rows
        )


def test_error_lists_missing_input_columns(spark, tmp_path):
    add_file(tmp_path, "raw_cells", pa.table({"cellid": ["1"], "HLA_A_1": ["02:01"]}))
    with pytest.raises(ValueError, match="lacks the columns ancestry, hla_a_2"):
        analysis.full_analysis(spark, str(tmp_path))


def test_full_analysis_handles_empty_training_set(spark, tmp_path):
    add_file(
        tmp_path,
        "raw_cells",
        [("1", "Asian", *ASIAN_TYPING), ("2", "European", *EUROPEAN_TYPING)],
    )
    summary = (2, 2, 2, 0, 2, None, 29, None, None, 0.5, 0.0, 0.5, False)
    assert sorted_tuples(analysis.full_analysis(spark, str(tmp_path))) == [summary]


def test_classifiers_handle_single_class_with_one_training_sample(spark, tmp_path):
    add_file(
        tmp_path,
        "raw_cells",
        [(cellid, "European", *EUROPEAN_TYPING) for cellid in "12"],
    )
    expected = [("test", 29, 1, 1, 1.0), ("train", 29, 1, 1, 1.0)]
    assert sorted_tuples(classifiers.knn_evaluation(spark, str(tmp_path))) == expected
    for job in (classifiers.tree_evaluation, classifiers.logistic_evaluation):
        assert [row.accuracy for row in job(spark, str(tmp_path)).collect()] == [
            1.0,
            1.0,
        ]
