"""Brute-force reference implementations used to validate the distributed classifiers."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from tests.support import run_sql


@dataclass
class Encoded:
    """Multi-hot encoded samples of a dataset as dense arrays, computed in SQL and sorted by ID."""

    data_dir: str

    @cached_property
    def _rows(self):
        return run_sql("multi_hot", self.data_dir).sort_by("cellid").to_pydict()

    @cached_property
    def vocabulary(self) -> list[str]:
        return (
            run_sql("top_vocabulary", self.data_dir)
            .sort_by("rank")["allele"]
            .to_pylist()
        )

    @cached_property
    def cellids(self) -> np.ndarray:
        return np.array(self._rows["cellid"], dtype=object)

    @cached_property
    def x(self) -> np.ndarray:
        return np.array([list(map(int, flags)) for flags in self._rows["flags"]])

    @cached_property
    def y(self) -> np.ndarray:
        return np.array(self._rows["label"])

    @cached_property
    def test(self) -> np.ndarray:
        return np.array(self._rows["is_test"])

    @cached_property
    def training(self) -> tuple[np.ndarray, np.ndarray]:
        return self.x[~self.test], self.y[~self.test]

    @cached_property
    def draws(self) -> np.ndarray:
        """Bootstrap draw counts, with one row per resample and one column per training sample."""
        resamples = run_sql("bootstrap_resamples", self.data_dir).sort_by("cellid")
        return np.array(resamples["draws"].to_pylist()).T


def tree(
    x, y, min_split=20, min_leaf=7, max_depth=30, complexity=Fraction(1, 100)
) -> dict:
    """Grow and prune a decision tree, returning ``{node_id: (split column or None, n0, n1)}``."""
    split_penalty = complexity * int(min(y.sum(), len(y) - y.sum()))

    def impurity(n, n_pos):
        return Fraction(2 * int(n_pos) * int(n - n_pos), int(n))

    def build_subtree(node_id, x, y, depth):
        n, n_pos = len(y), int(y.sum())
        leaf_result = min(n_pos, n - n_pos), {node_id: (None, n - n_pos, n_pos)}
        if n < min_split or depth >= max_depth:
            return leaf_result
        candidate_splits = [
            (
                impurity(n_right, n_right_pos)
                + impurity(n - n_right, n_pos - n_right_pos),
                column,
            )
            for column, (n_right, n_right_pos) in enumerate(zip(x.sum(axis=0), y @ x))
            if min_leaf <= n_right <= n - min_leaf
        ]
        if not candidate_splits or min(candidate_splits)[0] >= impurity(n, n_pos):
            return leaf_result
        column = min(candidate_splits)[1]
        cost = split_penalty
        nodes = {node_id: (column, n - n_pos, n_pos)}
        for flag in (0, 1):
            mask = x[:, column] == flag
            child_cost, child_nodes = build_subtree(
                2 * node_id + flag, x[mask], y[mask], depth + 1
            )
            cost = cost + child_cost
            nodes = nodes | child_nodes
        return (cost, nodes) if cost < leaf_result[0] else leaf_result

    return build_subtree(1, x, y, 0)[1]


def find_leaf(nodes: dict, flags) -> int:
    node_id = 1
    while nodes[node_id][0] is not None:
        node_id = 2 * node_id + int(flags[nodes[node_id][0]])
    return node_id


def neighbour_votes(queries, x, y, weights, k_values) -> dict:
    """Run an all-pairs k-NN search, mapping k to arrays (radius, class 0 votes, class 1 votes)."""
    distances = (
        queries.sum(axis=1)[:, None] + x.sum(axis=1) - (2.0 * queries @ x.T).astype(int)
    )
    histograms = [
        np.bincount(2 * row + y, weights, 26).reshape(13, 2) for row in distances
    ]
    cumulative_votes = np.cumsum(histograms, axis=1).astype(int)
    votes = {}
    for k in k_values:
        radius = (cumulative_votes.sum(axis=2) >= min(k, weights.sum())).argmax(axis=1)
        votes[k] = (radius, *cumulative_votes[np.arange(len(queries)), radius].T)
    return votes


def accuracy_and_kappa(y_true, y_pred) -> tuple[float, float | None]:
    accuracy = float(np.mean(y_true == y_pred))
    chance = sum(
        np.mean(y_true == label) * np.mean(y_pred == label) for label in (0, 1)
    )
    return accuracy, None if chance == 1 else float((accuracy - chance) / (1 - chance))


def tuning_curve(x, y, draws, k_values) -> list[tuple]:
    metrics = {k: [] for k in k_values}
    for weights in draws:
        out_of_bag = weights == 0
        for k, (_, neg_votes, pos_votes) in neighbour_votes(
            x[out_of_bag], x, y, weights, k_values
        ).items():
            metrics[k].append(accuracy_and_kappa(y[out_of_bag], pos_votes >= neg_votes))
    means = {k: np.mean(values, axis=0).tolist() for k, values in metrics.items()}
    best_accuracy = max(accuracy for accuracy, _ in means.values())
    best_k = max(
        k for k, (accuracy, _) in means.items() if accuracy >= best_accuracy - 1e-12
    )
    return [(k, *means[k], k == best_k) for k in k_values]


def log_odds(coefficients, x) -> np.ndarray:
    return coefficients[0] + x @ coefficients[1:]


def log_loss(coefficients, x, y, weights=None) -> float:
    margins = (2 * y - 1) * log_odds(coefficients, x)
    return float(np.average(np.logaddexp(0, -margins), weights=weights))


def logistic(x, y, weights=None) -> np.ndarray:
    """Fit logistic regression by dense iteratively reweighted least squares until convergence."""
    weights = np.ones(len(y)) if weights is None else weights
    design = np.column_stack([np.ones(len(y)), x])
    coefficients = np.zeros(design.shape[1])
    loss = np.log(2)
    for _ in range(200):
        p = np.exp(-np.logaddexp(0, -design @ coefficients))
        hessian = design.T @ (design * (weights * p * (1 - p))[:, None])
        step = np.linalg.solve(
            hessian + 1e-9 * np.eye(len(hessian)), design.T @ (weights * (y - p))
        )
        while log_loss(coefficients + step, x, y, weights) > loss + 1e-15:
            step /= 2
        coefficients = coefficients + step
        previous_loss = loss
        loss = log_loss(coefficients, x, y, weights)
        if previous_loss - loss < 1e-11:
            break
    return coefficients


def predicted_labels(queries, x, y, k) -> dict[str, np.ndarray]:
    """Return the labels that the tree, k-NN and logistic classifiers predict for the queries."""
    nodes = tree(x, y)
    leaves = [nodes[find_leaf(nodes, flags)] for flags in queries]
    _, neg_votes, pos_votes = neighbour_votes(queries, x, y, np.ones(len(y)), [k])[k]
    return {
        "tree": np.array([n1 > n0 for _, n0, n1 in leaves]),
        "knn": pos_votes >= neg_votes,
        "logistic": log_odds(logistic(x, y), queries) >= 0,
    }
