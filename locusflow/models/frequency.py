"""The relative-frequency classifier.

The model is a table: for every allele, the share of its occurrences that falls in each class. A
sample's score for a class is the product of that class's shares over its six slots, skipping
alleles missing from the model. There is no smoothing and no prior, so this is not naive Bayes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from locusflow.functions.alleles import carried_alleles
from locusflow.functions.barriers import compute_once
from locusflow.functions.conditions import first_match
from locusflow.functions.literals import array_literal
from locusflow.operators.evaluation import TOLERANCE, accuracy_by, with_accuracy
from locusflow.operators.joins import lookup_join
from locusflow.schema import LOCUS_SLOTS, SLOTS, class_column
from locusflow.storage.scratch import stage


class FrequencyClassifier:
    """Fits and applies relative-frequency models for any number of classes."""

    def __init__(self, classes: Sequence[str]) -> None:
        self.classes = tuple(classes)
        self.count_columns = [class_column("n", label) for label in classes]
        self.share_columns = [class_column("p", label) for label in classes]
        self.score_columns = [class_column("score", label) for label in classes]

    def count(
        self, samples: DataFrame, by: Sequence[str] = (), weight: Column | int = 1
    ) -> DataFrame:
        """Count each allele's occurrences per class. A homozygous sample counts twice."""
        alleles_df = samples.withColumn("allele", explode(array(*SLOTS)))
        count_exprs = (
            F.sum(when(col("descent") == label, weight).otherwise(0)).alias(name)
            for label, name in zip(self.classes, self.count_columns)
        )
        return (
            alleles_df.dropna(subset="allele").groupBy("allele", *by).agg(*count_exprs)
        )

    def with_shares(self, counts_df: DataFrame) -> DataFrame:
        """Add the total ``n`` and the per-class shares, dropping alleles with no occurrences."""
        totals_df = counts_df.withColumn("n", sum(map(col, self.count_columns))).filter(
            "n > 0"
        )
        share_exprs = (try_divide(name, "n") for name in self.count_columns)
        return totals_df.withColumns(dict(zip(self.share_columns, share_exprs)))

    def fit(self, samples: DataFrame) -> DataFrame:
        """Fit a model to cleaned samples. Stage or save it before predicting with it."""
        return self.with_shares(self.count(samples))

    def fit_out_of_fold(self, folds_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """For each ``fold``, fit a model on all other folds, limited to that fold's alleles.

        Out-of-fold counts are an allele's total minus the fold's own count, so all the models
        come from one pass over the samples. Each combination of the ``by`` columns is a separate
        cross-validation.
        """
        allele_window = Window.partitionBy("allele", *by)
        oof_counts = {
            name: F.sum(name).over(allele_window) - col(name)
            for name in self.count_columns
        }
        return self.with_shares(
            self.count(folds_df, [*by, "fold"]).withColumns(oof_counts)
        )

    def attach(
        self, samples: DataFrame, model: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Join each slot's per-class shares onto the samples, with nulls for unknown alleles.

        The result keeps one row per sample, so scoring needs no further aggregation.
        """
        column_mappings = [
            {"allele": slot, **{name: f"{slot}_{name}" for name in self.share_columns}}
            for slot in SLOTS
        ]
        join_keys = ["allele", *by]
        return lookup_join(
            samples,
            model.select(*join_keys, *self.share_columns),
            join_keys,
            column_mappings,
        )

    def attach_out_of_fold(
        self, folds_df: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Join onto each sample the shares from the model fitted without its fold."""
        return self.attach(
            folds_df, stage(self.fit_out_of_fold(folds_df, by)), [*by, "fold"]
        )

    def decide(
        self, evidence_df: DataFrame, min_ratio_col: str | None = None
    ) -> DataFrame:
        """Add ``known_slots``, per-class scores and ``predicted_descent`` to ``attach`` output.

        Ties, including all scores 0 or all 1, go to the class whose name sorts first. If
        ``min_ratio_col`` is given, shares are first clamped between its value and 1 minus it.
        """
        clamp_template = f"least(greatest({{}}, {min_ratio_col}), 1 - {min_ratio_col})"
        scores = self._scores(clamp_template if min_ratio_col else "{}")
        known_slots_sql = " + ".join(
            f"int({slot}_{self.share_columns[0]} IS NOT NULL)" for slot in SLOTS
        )
        scored_df = evidence_df.withColumns(
            {
                "known_slots": expr(known_slots_sql),
                **dict(zip(self.score_columns, scores)),
            }
        )

        max_score = greatest(lit(0.0), *self.score_columns)
        prediction = first_match(
            (col(score) * (1 + TOLERANCE) >= max_score, label)
            for label, score in sorted(zip(self.classes, self.score_columns))
        )
        return scored_df.withColumn("predicted_descent", prediction)

    def predict(self, samples: DataFrame, model: DataFrame) -> DataFrame:
        """Score cleaned samples with a staged or saved model."""
        return self.decide(self.attach(samples, model))

    def sweep(
        self, evidence_df: DataFrame, min_ratios: Sequence[float], by: str
    ) -> DataFrame:
        """Compute ``n``, ``correct`` and ``accuracy`` per ``by`` value and lower bound on shares.

        ``step`` is the zero-based index of the bound. Most samples get the same prediction under
        every bound, so they are scored once, with a null step, and added to every step after
        aggregation.
        """
        all_steps = array_literal(range(len(min_ratios)), "int")
        min_ratio = get(array_literal(min_ratios, "double"), "step")
        steps = when(~self._is_settled(max(min_ratios)), all_steps)
        exploded_df = (
            compute_once(evidence_df, {by: col(by), "steps": steps})
            .withColumn("step", explode_outer("steps"))
            .withColumn("min_ratio", zeroifnull(min_ratio))
        )
        applicable_steps = when(isnull("step"), all_steps).otherwise(array("step"))
        return with_accuracy(
            accuracy_by(self.decide(exploded_df, "min_ratio"), by, "step")
            .withColumn("step", explode(applicable_steps))
            .groupBy(by, "step", min_ratio.alias("min_ratio"))
            .agg(F.sum("n").alias("n"), F.sum("correct").alias("correct"))
        )

    def _is_settled(self, largest_min_ratio: float) -> Column:
        """Check whether the same class is predicted under every lower bound up to the given one.

        Clamping can raise a share at most to the bound, and lower it at most to 1 minus the bound.
        A class is a candidate only if its best-case score reaches every class's worst-case score.
        """
        worst_case_template = f"least({{}}, 1 - {largest_min_ratio}D)"
        best_case_template = f"greatest({{}}, {largest_min_ratio}D)"
        threshold = greatest(lit(0.0), *self._scores(worst_case_template))
        candidate_flags = (
            score * (1 + TOLERANCE) >= threshold
            for score in self._scores(best_case_template)
        )
        return sum(flag.cast("int") for flag in candidate_flags) == 1

    def _scores(self, share_template: str) -> list[Column]:
        """Return each class's product of shares, wrapping each share in the given SQL template.

        Unknown alleles are skipped first, since ``greatest`` would turn their null into the bound.
        Multiplying locus by locus makes the result independent of the order within a locus.
        """

        def build_factor_sql(share_col: str) -> str:
            return f"if({share_col} IS NULL, 1, {share_template.format(share_col)})"

        def multiply_shares(name: str) -> Column:
            locus_factors = (
                [build_factor_sql(f"{slot}_{name}") for slot in pair]
                for pair in LOCUS_SLOTS.values()
            )
            return expr(
                " * ".join(f"({first} * {second})" for first, second in locus_factors)
            )

        return [multiply_shares(name) for name in self.share_columns]


def mask_homozygous_duplicates(samples: DataFrame) -> DataFrame:
    """Set the second slot of each homozygous locus to null, so that the allele counts only once."""
    return samples.withColumns(dict(zip(SLOTS, carried_alleles())))
