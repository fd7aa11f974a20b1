from fractions import Fraction

import numpy as np
import pytest

from locusflow.functions.literals import create_local_dataframe
from locusflow.models.tree import fit_tree
from locusflow.operators.encoding import Vocabulary
from locusflow.operators.patterns import count_patterns
from locusflow.plans import classifiers
from locusflow.settings import Settings
from locusflow.storage.scratch import stage
from tests import brute_force
from tests.examples import CLASSES
from tests.support import assert_same_rows, run_sql, sorted_tuples


@pytest.fixture(scope="module")
def nodes(dense):
    return brute_force.tree(*dense.training)


def fit_on_arrays(spark, x, y, **limits):
    rows = [
        ((np.flatnonzero(flags) + 1).tolist(), int(label)) for flags, label in zip(x, y)
    ]
    patterns_df = stage(
        count_patterns(
            create_local_dataframe(spark, rows, "features array<int>, label int")
        )
    )
    vocabulary = Vocabulary(tuple(f"allele{column}" for column in range(x.shape[1])))
    tree = fit_tree(patterns_df, vocabulary, Settings(**limits))
    return {
        node.node_id: (node.split - 1 if node.split else None, *node.counts)
        for node in tree.nodes
    }


def test_nodes_match_post_pruned_reference_tree(spark, dense, nodes):
    expected = [
        (
            node_id,
            node_id.bit_length() - 1,
            None if split_column is None else dense.vocabulary[split_column],
            n0,
            n1,
            CLASSES[n1 > n0],
        )
        for node_id, (split_column, n0, n1) in nodes.items()
    ]
    assert len(expected) > 9
    assert_same_rows(classifiers.tree_nodes(spark, dense.data_dir), expected)


def test_predictions_match_reference_tree(spark, dense, nodes):
    expected = []
    for cellid, is_test, label, flags in zip(
        dense.cellids, dense.test.tolist(), dense.y, dense.x
    ):
        leaf_id = brute_force.find_leaf(nodes, flags)
        _, n0, n1 = nodes[leaf_id]
        expected.append(
            (cellid, is_test, CLASSES[label], leaf_id, n1 / (n0 + n1), CLASSES[n1 > n0])
        )
    assert_same_rows(classifiers.tree_predict(spark, dense.data_dir), expected)


def test_rules_select_exactly_their_leaf_samples(spark, dense, nodes):
    x, y = dense.training
    rules = classifiers.tree_fit(spark, dense.data_dir).collect()
    assert {rule.node_id for rule in rules} == {
        i for i, node in nodes.items() if node[0] is None
    }
    for rule in rules:
        present_mask, absent_mask = (
            np.isin(dense.vocabulary, alleles.split(", ")) for alleles in rule[1:3]
        )
        matched = x[:, present_mask].all(axis=1) & ~x[:, absent_mask].any(axis=1)
        assert rule.n == matched.sum()
        assert rule.correct == np.sum(
            y[matched] == CLASSES.index(rule.predicted_descent)
        )


def test_split_allele_prevalence_uses_all_test_samples(spark, dense, nodes):
    carrier_stats = {
        row[:3]: row[3:]
        for row in sorted_tuples(run_sql("carriers_by_set_and_class", dense.data_dir))
    }
    expected = {}
    for node_id, (split_column, _, _) in sorted(nodes.items(), reverse=True):
        if split_column is not None:
            allele = dense.vocabulary[split_column]
            counts, _, prevalences = zip(
                *(carrier_stats.get(("test", c, allele), (0, 0, 0.0)) for c in CLASSES)
            )
            expected[allele] = (allele, node_id.bit_length() - 1, *counts, *prevalences)
    assert_same_rows(
        classifiers.tree_split_prevalence(spark, dense.data_dir), expected.values()
    )


def test_pruning_keeps_split_when_only_descendants_reduce_error(spark):
    feature_combinations = [[a, b, c] for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    x = np.repeat(feature_combinations, [31, 30, 32, 30, 31, 30, 33, 30], axis=0)
    y = x.sum(axis=1) % 2
    fitted_nodes = fit_on_arrays(spark, x, y)
    assert len(fitted_nodes) == 15
    assert fitted_nodes == brute_force.tree(x, y)


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"max_depth": 3},
        {"min_split": 2, "min_leaf": 1, "complexity": Fraction(1, 200)},
        {"min_split": 500},
    ],
)
def test_tie_breaking_and_limits_on_noisy_data_with_duplicate_columns(spark, limits):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 2, (300, 5))[:, [0, 1, 1, 2, 3, 4]]
    y = (x[:, 1] + x[:, 3] - x[:, 5] + rng.normal(size=300) > 0.5).astype(int)
    assert fit_on_arrays(spark, x, y, **limits) == brute_force.tree(x, y, **limits)
