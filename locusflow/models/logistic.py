"""Unpenalised logistic regression on allele presence, for one model or many at once.

MLlib fits one model at a time, so 25 bootstrap refits would take hundreds of passes over the data.
Here every pass is one aggregation that yields the gradient and Hessian of a batch of models, and
Newton's method needs about ten passes in total.

A model is keyed by its *group* of rows and its *lane*, an index into each row's count arrays.
Models that weight the same patterns differently, such as resamples, are lanes of one row, so a
pattern's feature pairs are exploded once for all of them.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from locusflow.functions.barriers import compute_once
from locusflow.functions.descent import prediction_to_class
from locusflow.functions.literals import array_literal, create_local_dataframe
from locusflow.operators.encoding import Vocabulary
from locusflow.operators.evaluation import agreement
from locusflow.operators.patterns import matrix_batches
from locusflow.schema import SLOTS, class_column

# Fitting stops when a Newton step's predicted decrease in mean log-loss is less than this.
LOSS_TOLERANCE = 1e-6
MAX_PASSES = 100

# Added to the Hessian's diagonal, not to the loss: it keeps steps finite for alleles that are
# absent, redundant or seen in one class only, without moving the optimum.
_DAMPING = 1e-9

_PROBABILITY = "1 / (1 + exp(-log_odds))"

# Each per-lane aggregate's SQL template and degree (the most features it is grouped by at a time).
_QUANTITIES = {
    "size": ("{n}", 0),
    "loss": ("{n} * (ln(1 + {small}) + greatest({odds}, 0)) - {ones} * {odds}", 0),
    "residual": ("{ones} - {n} * if({odds} < 0, {small}, 1) / (1 + {small})", 1),
    "variance": ("{n} * {small} / (1 + {small}) / (1 + {small})", 2),
}

_ModelKey = tuple[int, int]


@dataclass(frozen=True)
class FitResult:
    """The result of fitting one model.

    Attributes:
        coefficients: The intercept, followed by one coefficient per vocabulary rank.
        log_loss: The mean log-loss on the training samples.
    """

    coefficients: np.ndarray
    log_loss: float


@dataclass(frozen=True)
class LogisticModel:
    """Models the log-odds of the second class. Has no coefficients if fitted on no samples."""

    coefficients: Sequence[float]
    vocabulary: Vocabulary
    classes: tuple[str, str]

    @classmethod
    def from_coefficient_table(
        cls,
        coefficients_df: DataFrame,
        vocabulary: Vocabulary,
        classes: tuple[str, str],
    ) -> "LogisticModel":
        """Rebuild a model from the output of ``coefficient_table``."""
        rows = sorted(coefficients_df.select("rank", "term", "coefficient").collect())
        if rows and tuple(row.term for row in rows[1:]) != vocabulary.alleles:
            raise ValueError("the coefficients belong to another vocabulary")
        return cls([row.coefficient for row in rows], vocabulary, classes)

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term; the intercept has rank 0."""
        terms = ("intercept", *self.vocabulary.alleles)
        rows = [
            (terms[rank], rank, value) for rank, value in enumerate(self.coefficients)
        ]
        return create_local_dataframe(
            spark, rows, "term string, rank int, coefficient double"
        )

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add the probability of the second class, and predict that class if it is at least 0.5."""
        probability_col = class_column("p", self.classes[1])
        scored_df = with_log_odds(
            encoded_df.withColumn("model", lit(0)), "model", {0: self.coefficients}
        )
        return (
            scored_df.withColumn(probability_col, expr(_PROBABILITY))
            .withColumn(
                "predicted_descent",
                prediction_to_class(col(probability_col) >= 0.5, self.classes),
            )
            .drop("model", "log_odds")
        )


def fit_logistic(
    patterns: DataFrame, vocabulary: Vocabulary, classes: tuple[str, str]
) -> LogisticModel:
    """Fit one model to staged patterns with the label counts ``n0`` and ``n1``."""
    single_group_df = patterns.withColumn("model", lit(0))
    fit = fit_per_group(single_group_df, "model", [0], len(vocabulary)).get(0)
    return LogisticModel(fit.coefficients.tolist() if fit else [], vocabulary, classes)


def fit_resamples(
    resampled_df: DataFrame, resamples: int, vocabulary_size: int
) -> dict[int, FitResult]:
    """Fit a model per resample (1-based) to staged patterns with ``label`` and ``drawn``."""
    count_exprs = (
        f"if(label = {y}, drawn, array_repeat(0L, {resamples})) AS n{y}" for y in (0, 1)
    )
    fits = fit_lanes(
        resampled_df.selectExpr("features", *count_exprs), resamples, vocabulary_size
    )
    return {lane + 1: fit for lane, fit in fits.items()}


def fit_lanes(
    patterns: DataFrame, num_lanes: int, vocabulary_size: int
) -> dict[int, FitResult]:
    """Fit a model per lane (0-based) to staged patterns with the count arrays ``n0`` and ``n1``."""
    single_group_df = patterns.selectExpr("0 AS group", "features", "n0", "n1")
    fits = _fit_newton(
        single_group_df, [(0, lane) for lane in range(num_lanes)], vocabulary_size
    )
    return {lane: fit for (_, lane), fit in fits.items()}


def fit_per_group(
    patterns: DataFrame, group_col: str, groups: Sequence[int], vocabulary_size: int
) -> dict[int, FitResult]:
    """Fit a model to each non-empty group in ``groups``, sharing the passes over the data."""
    single_lane_df = patterns.selectExpr(
        f"{group_col} AS group", "features", "array(n0) n0", "array(n1) n1"
    )
    fits = _fit_newton(single_lane_df, [(key, 0) for key in groups], vocabulary_size)
    return {key: fit for (key, _), fit in fits.items()}


def _fit_newton(
    patterns: DataFrame, model_keys: Sequence[_ModelKey], vocabulary_size: int
) -> dict[_ModelKey, FitResult]:
    """Fit models with Newton's method, halving any step that increases the loss.

    Every fit starts from zero. A warm start from another fit would persist in any direction that
    the model's own samples leave unconstrained, and so leak into its validation.
    """
    candidates = dict.fromkeys(model_keys, np.zeros(vocabulary_size + 1))
    fits: dict[_ModelKey, FitResult] = {}
    for _ in range(MAX_PASSES):
        next_candidates = {}
        for batch in matrix_batches(sorted(candidates), vocabulary_size):
            moments = _compute_moments(
                patterns, {key: candidates[key] for key in batch}
            )
            for key, num_samples, loss, residual, hessian in moments:
                if key in fits and loss / num_samples > fits[key].log_loss:
                    next_candidates[key] = (
                        fits[key].coefficients + candidates[key]
                    ) / 2
                    continue
                fits[key] = FitResult(candidates[key], loss / num_samples)
                hessian[np.diag_indices_from(hessian)] += _DAMPING * num_samples
                step = np.linalg.solve(hessian, residual)
                if residual @ step / (2 * num_samples) > LOSS_TOLERANCE:
                    next_candidates[key] = candidates[key] + step
        candidates = next_candidates
        if not candidates:
            return fits
    raise ArithmeticError(
        f"{len(candidates)} regressions did not converge in {MAX_PASSES} passes"
    )


def evaluate_per_group(
    patterns: DataFrame, group_col: str, fits: Mapping[int, FitResult]
) -> DataFrame:
    """Compute ``n``, ``accuracy`` and ``kappa`` for each group's patterns using its own model."""
    coefficients = {key: fit.coefficients for key, fit in fits.items()}
    scored_df = with_log_odds(patterns, group_col, coefficients)
    return agreement(scored_df, col("log_odds") >= 0, group_col)


def with_log_odds(
    df: DataFrame, group_col: str, coefficients: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Add ``log_odds`` to the rows of the groups that have coefficients, and drop the others."""
    coef_matrix = np.array(list(coefficients.values()), ndmin=2)
    literal_cols = {
        "_table": array_literal(coef_matrix.ravel().tolist(), "double"),
        "_groups": array_literal(coefficients, "int"),
    }
    terms = (
        f"coalesce(get(_table, _start + get(_terms, {i})), 0)"
        for i in range(len(SLOTS) + 1)
    )
    return (
        df.withColumns(literal_cols)
        .filter(f"array_contains(_groups, {group_col})")
        .selectExpr(
            "*",
            f"int(array_position(_groups, {group_col}) - 1) * {coef_matrix.shape[1]} AS _start",
            "array_prepend(features, 0) AS _terms",
        )
        .selectExpr(
            "* EXCEPT (_table, _groups, _start, _terms)",
            f"{' + '.join(terms)} AS log_odds",
        )
    )


def _entries_sql() -> str:
    """Build SQL for the matrix entries a row's ``quantity`` adds to, as indices into its ``terms``.

    Entry (0, 0) sums over all rows, (0, j) over the carriers of a feature, and (i, j) with i < j
    over the carriers of two. So only the variance needs feature pairs, and only its upper triangle.
    """

    def build_entry_array(degree: int, num_features: int) -> str:
        pairs = [(0, 0), *combinations(range(num_features + 1), 2)]
        packed_pairs = (
            str(i << 3 | j) for i, j in pairs if (i > 0) + (j > 0) <= degree
        )
        return f"array({', '.join(packed_pairs)})"

    entries_by_quantity = (
        f"array({', '.join(build_entry_array(degree, num_features) for num_features in range(len(SLOTS) + 1))})"
        for _, degree in _QUANTITIES.values()
    )
    return f"array({', '.join(entries_by_quantity)})[quantity][size(terms) - 1]"


def _lane_quantities(
    patterns: DataFrame, groups: list[int], lanes: list[int], coef_tensor: np.ndarray
) -> DataFrame:
    """Return each pattern's group position, its ``terms``, and every quantity for every lane.

    ``coef_tensor`` holds the coefficients, indexed by group, rank and lane.
    """
    padding_rank = coef_tensor.shape[1]
    num_lanes = len(lanes)
    flat_coefs = array_literal(
        np.pad(coef_tensor, ((0, 0), (0, 1), (0, 0))).ravel().tolist(), "double"
    )
    # This is rebuilt on every pass. A SQL string takes one JVM call; the Column API takes dozens.
    position_sql = (
        f"int(array_position(array({', '.join(map(str, groups))}), group) - 1)"
    )
    ranks = [
        "0",
        *(f"coalesce(get(features, {i}), {padding_rank})" for i in range(len(SLOTS))),
    ]
    offsets = (
        f"({position_sql} * {padding_rank + 1} + {rank}) * {num_lanes} + 1"
        for rank in ranks
    )
    weights = {
        f"weights{i}": f"slice(flat, {offset}, {num_lanes})"
        for i, offset in enumerate(offsets)
    }
    precomputed_cols = {
        name: expr(sql) for name, sql in {"position": position_sql, **weights}.items()
    }
    log_odds_exprs = (
        " + ".join(f"{w}[{i}]" for w in weights) + f" AS odds{i}"
        for i in range(num_lanes)
    )
    template_args = [
        {
            "n": f"double(n0[{lane}] + n1[{lane}])",
            "ones": f"n1[{lane}]",
            "odds": f"odds{i}",
            "small": f"exp(-abs(odds{i}))",
        }
        for i, lane in enumerate(lanes)
    ]
    quantities_sql = ", ".join(
        f"array({', '.join(map(sql.format_map, template_args))})"
        for sql, _ in _QUANTITIES.values()
    )
    # A higher-order function keeps a projection out of whole-stage code generation. Its lanes are
    # then compiled as many short methods, and not as one that is too long for the JVM to optimise.
    return (
        compute_once(
            patterns.filter(f"{position_sql} >= 0").withColumn("flat", flat_coefs),
            precomputed_cols,
        )
        .selectExpr(
            "position",
            "transform(features, rank -> rank) AS ranks",
            "n0",
            "n1",
            *log_odds_exprs,
        )
        .selectExpr(
            "position",
            "transform(array_prepend(ranks, 0), rank -> rank) AS terms",
            f"array({quantities_sql}) AS quantities",
        )
    )


def _compute_moments(
    patterns: DataFrame, coefficients: Mapping[_ModelKey, np.ndarray]
) -> Iterator[tuple[_ModelKey, float, float, np.ndarray, np.ndarray]]:
    """Yield the key, sample count, total log-loss, negative gradient and Hessian of each model.

    The keys must form a Cartesian product of groups and lanes. Models without samples are skipped.
    """
    groups, lanes = (sorted(set(ids)) for ids in zip(*coefficients))
    coef_tensor = np.array(
        [np.transpose([coefficients[g, lane] for lane in lanes]) for g in groups]
    )
    shape = (
        len(groups),
        len(_QUANTITIES),
        num_terms := coef_tensor.shape[1],
        num_terms,
    )
    block_sql = f"position * {len(_QUANTITIES)}L + quantity"
    cell_sql = f"(({block_sql}) * {num_terms} + terms[entry >> 3]) * {num_terms} + terms[entry & 7] AS cell"
    sums_sql = ", ".join(f"sum(summands[{i}])" for i in range(len(lanes)))
    entries = (
        _lane_quantities(patterns, groups, lanes, coef_tensor)
        .selectExpr(
            "position", "terms", "posexplode_outer(quantities) AS (quantity, summands)"
        )
        .selectExpr("*", f"explode_outer({_entries_sql()}) AS entry")
        .groupBy(expr(cell_sql))
        .agg(expr(f"array({sums_sql}) AS sums"))
        .toArrow()
    )
    positions, quantities, i, j = np.unravel_index(entries["cell"].to_numpy(), shape)
    values = (
        entries["sums"].combine_chunks().flatten().to_numpy().reshape(-1, len(lanes))
    )
    for position in np.unique(positions):
        size_idx, loss_idx, residual_idx, hessian_idx = (
            np.flatnonzero((positions == position) & (quantities == n))
            for n in range(shape[1])
        )
        for lane, lane_sums in zip(lanes, values.T):
            residual = np.zeros(num_terms)
            hessian = np.zeros((num_terms, num_terms))
            residual[j[residual_idx]] = lane_sums[residual_idx]
            hessian[i[hessian_idx], j[hessian_idx]] = hessian[
                j[hessian_idx], i[hessian_idx]
            ] = lane_sums[hessian_idx]
            np.fill_diagonal(hessian, hessian[0])
            if num_samples := lane_sums[size_idx].item():
                yield (groups[position], lane), num_samples, lane_sums[
                    loss_idx
                ].item(), residual, hessian
