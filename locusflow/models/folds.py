"""Fit the classifiers for all cross-validation folds in the same number of passes as a single fit.

Each fold has its own vocabulary, but all are indexed by one *shared* vocabulary, their union. For
each fold, alleles outside its vocabulary are removed from the samples, and its counts occupy one
*lane* (array index) of a single pattern table. The vocabularies differ only in a few rare alleles,
so most samples have the same features in every fold, and the combined table has barely more rows
than that of a single fold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_except, col, expr

from locusflow.functions.conditions import first_match
from locusflow.functions.descent import prediction_to_class
from locusflow.functions.literals import array_literal
from locusflow.models.knn import NeighbourClassifier
from locusflow.models.logistic import FitResult, fit_lanes, with_log_odds
from locusflow.models.tree import Tree, fit_trees
from locusflow.operators.encoding import Vocabulary
from locusflow.operators.frequencies import allele_copies, top_alleles
from locusflow.operators.patterns import deduplicate_rows
from locusflow.settings import Settings
from locusflow.storage.scratch import stage


def out_of_fold_vocabularies(
    samples: DataFrame, n_folds: int, size: int
) -> list[Vocabulary]:
    """Return, for each fold, the alleles with the most carriers in the other folds, in one pass."""
    out_of_fold_counts = ", ".join(
        f"count_if(fold != {lane + 1})" for lane in range(n_folds)
    )
    carriers = (
        allele_copies(samples)
        .groupBy("allele")
        .agg(expr(f"array({out_of_fold_counts}) AS carriers"))
        .selectExpr("allele", "posexplode(carriers) AS (lane, n)")
        .filter("n > 0")
    )
    ranked = sorted(
        top_alleles(carriers, size, "lane").select("rank", "lane", "allele").collect()
    )
    return [
        Vocabulary(tuple(row.allele for row in ranked if row.lane == lane))
        for lane in range(n_folds)
    ]


@dataclass(frozen=True)
class FoldEncoding:
    """The ``shared`` vocabulary and each lane's ``ranks`` in it, by descending carrier count."""

    shared: Vocabulary
    ranks: list[list[int]]
    classes: tuple[str, str]

    @classmethod
    def choose(cls, samples: DataFrame, settings: Settings) -> "FoldEncoding":
        """Build the vocabularies from cleaned samples with a ``fold`` column. Fold 1 is lane 0."""
        vocabularies = out_of_fold_vocabularies(
            samples, settings.folds, settings.vocabulary_size
        )
        shared_ranks: dict[str, int] = {}
        ranks = [
            [shared_ranks.setdefault(a, len(shared_ranks) + 1) for a in v.alleles]
            for v in vocabularies
        ]
        return cls(Vocabulary(tuple(shared_ranks)), ranks, settings.classes)

    def held_out(self, samples: DataFrame) -> DataFrame:
        """Add the ``lane`` column and encode each sample with the vocabulary of its own fold.

        Samples with no alleles in that vocabulary are dropped.
        """
        encoded = self.shared.encode(samples, self.classes).withColumn(
            "lane", col("fold") - 1
        )
        return _drop_excluded_features(encoded, self._lacking(), "lane")

    def training_patterns(self, samples: DataFrame) -> DataFrame:
        """Count training samples per pattern and label, as per-lane arrays ``n0`` and ``n1``."""
        excluded_ranks = self._lacking()
        views = sorted(set(excluded_ranks))
        encoded = self.shared.encode(samples, self.classes).selectExpr(
            "fold",
            "label",
            "features",
            f"explode(sequence(0, {len(views) - 1})) AS view",
        )

        def count_by_lane(label: int) -> Column:
            count_exprs = (
                f"count_if(label = {label} AND view = {views.index(excluded)} AND fold != {lane + 1})"
                for lane, excluded in enumerate(excluded_ranks)
            )
            return expr(f"array({', '.join(count_exprs)}) AS n{label}")

        return (
            _drop_excluded_features(encoded, views, "view")
            .groupBy("features")
            .agg(*map(count_by_lane, deduplicate_rows))
        )

    def _lacking(self) -> list[tuple[int, ...]]:
        all_ranks = set(range(1, len(self.shared) + 1))
        return [
            tuple(sorted(all_ranks.difference(lane_ranks))) for lane_ranks in self.ranks
        ]


def _drop_excluded_features(
    encoded: DataFrame, excluded_ranks: list[tuple[int, ...]], index_column: str
) -> DataFrame:
    """Remove ``excluded_ranks[index_column]`` from each row's features and drop rows left empty."""
    excluded = array(*(array_literal(ranks, "int") for ranks in excluded_ranks))[
        col(index_column)
    ]
    filtered = encoded.withColumn("features", array_except("features", excluded))
    return filtered.filter("size(features) > 0")


@dataclass(frozen=True)
class FoldTraining:
    """The materialized training ``patterns`` of all folds, used to fit their models."""

    encoding: FoldEncoding
    patterns: DataFrame
    settings: Settings

    @classmethod
    def prepare(cls, samples: DataFrame, settings: Settings) -> "FoldTraining":
        """Build the encoding and patterns from cleaned samples with a ``fold`` column.

        This takes two passes, regardless of the number of folds.
        """
        encoding = FoldEncoding.choose(samples, settings)
        return cls(encoding, stage(encoding.training_patterns(samples)), settings)

    def fit_trees(self) -> list[Tree]:
        """Fit a pruned tree per lane, breaking ties between splits by its own vocabulary order."""
        return fit_trees(
            self.patterns, self.encoding.shared, self.encoding.ranks, self.settings
        )

    def fit_regressions(self) -> dict[int, FitResult]:
        """Fit a regression per non-empty lane. Alleles outside its vocabulary get no weight."""
        return fit_lanes(self.patterns, self.settings.folds, len(self.encoding.shared))

    def vote(self, held_out: DataFrame, k: int) -> DataFrame:
        """Add ``knn_descent`` to held-out samples using the k nearest neighbours in other folds."""
        knn = NeighbourClassifier(self.settings.classes, [k], len(self.encoding.shared))
        predictions = knn.predict_lanes(held_out, self.patterns, self.settings.folds)
        return predictions.selectExpr(
            *held_out.columns, "predicted_descent AS knn_descent"
        )

    def predict(
        self, held_out: DataFrame, trees: list[Tree], regressions: dict[int, FitResult]
    ) -> DataFrame:
        """Add ``tree_descent`` and ``logistic_descent`` using the models of each sample's lane."""
        classes = self.settings.classes
        coefficients = {lane: fit.coefficients for lane, fit in regressions.items()}
        tree_label = first_match(
            (col("lane") == lane, expr(tree.root.label_sql()))
            for lane, tree in enumerate(trees)
        )
        return with_log_odds(held_out, "lane", coefficients).select(
            *held_out.columns,
            prediction_to_class(tree_label == 1, classes).alias("tree_descent"),
            prediction_to_class(col("log_odds") >= 0, classes).alias(
                "logistic_descent"
            ),
        )
