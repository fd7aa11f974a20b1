"""End-to-end jobs that run several classifiers, or combine a download with its analysis."""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, try_divide

from locusflow.operators.cleaning import clean, select_cohort
from locusflow.operators.evaluation import (
    accuracy_by_set,
    class_slices,
    count_slices,
    is_correct,
    summarise_folds,
)
from locusflow.plans.download import download_raw_table
from locusflow.plans.exploration import save_exploration
from locusflow.plans.study import Study, run_concurrently
from locusflow.settings import DEFAULTS, Settings
from locusflow.sources.saved import Outputs
from locusflow.sources.tables import read_table
from locusflow.storage.scratch import stage

METHODS = ("tree", "knn", "logistic", "frequency")


def _predict_test_samples(study: Study, k: int) -> DataFrame:
    """Return the encoded test samples with a ``<method>_descent`` prediction per method."""
    predictions = study.classifiers(k).predict(study.encoded.filter("is_test"))
    with_frequency = study.frequency.predict(predictions, study.allele_shares)
    return with_frequency.withColumnRenamed("predicted_descent", "frequency_descent")


def _correct_by_method() -> dict[str, Column]:
    return {
        "n": lit(True),
        **{f"{m}_correct": is_correct(f"{m}_descent") for m in METHODS},
    }


def _row_count(rows: DataFrame) -> Column:
    return rows.agg(count("*")).scalar()


def _accuracy_by_method(study: Study) -> DataFrame:
    metrics = {
        "tree": accuracy_by_set(study.tree.predict(study.encoded)),
        "knn": study.knn_accuracy(),
        "logistic": accuracy_by_set(study.logistic.predict(study.encoded)),
        "frequency": accuracy_by_set(study.frequency.decide(study.evidence)),
    }
    method_dfs = (
        df.select(lit(method).alias("method"), "*") for method, df in metrics.items()
    )
    return reduce(DataFrame.unionByName, method_dfs)


def method_accuracies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the training and test accuracy of the four classifiers to reveal overfitting."""
    study = Study.load(spark, data_dir, settings)
    study.fit_all(lambda: study.evidence)
    return _accuracy_by_method(study)


def model_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each classifier's correct predictions per class on the same encoded test samples."""
    study = Study.load(spark, data_dir, settings)
    predictions = _predict_test_samples(study, study.fit_all().k)
    return count_slices(
        predictions, "descent", class_slices(settings.classes), _correct_by_method()
    )


def cross_validate_classifiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cross-validate all four classifiers on the same folds to avoid relying on a single split.

    Each fold's vocabulary and models are fitted on the other folds; only k is tuned once, on the
    standard split. The result counts each method's correct predictions among a fold's ``n`` encoded
    samples and is saved as ``fold_comparison``. Each method's unweighted mean accuracy over the
    folds with encoded samples is saved as ``mean_accuracies``, and the out-of-fold predictions
    as ``fold_predictions``.
    """
    cohort = stage(clean(read_table(spark, data_dir, "raw_cells"), settings.classes))
    study = Study(cohort, settings)
    outputs = Outputs(spark, output_dir)
    columns = [
        "cellid",
        "fold",
        "descent",
        *(f"{method}_descent" for method in METHODS),
    ]
    predictions = outputs.save(
        "fold_predictions", study.out_of_fold_predictions().select(columns)
    )
    scores = predictions.groupBy("fold").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in _correct_by_method().items()
        )
    )
    fold_sizes = study.folded.groupBy("fold").agg(count("*").alias("size"))
    counts = (
        fold_sizes.join(scores, "fold", "left")
        .fillna(0)
        .selectExpr(
            "fold",
            f"{study.best_k} AS k",
            "n",
            "size - n AS n_dropped",
            *(f"{method}_correct" for method in METHODS),
        )
    )
    comparison = outputs.save("fold_comparison", counts)
    means = comparison.agg(
        *(avg(try_divide(f"{m}_correct", "n")).alias(m) for m in METHODS)
    )
    outputs.save(
        "mean_accuracies", means.unpivot([], list(METHODS), "method", "mean_accuracy")
    )
    return comparison


def full_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full analysis on the raw table, save all output tables, and return the summary.

    The outputs are ``cleaned``, ``sample_counts``, ``preview``, ``exploration``, the tables of
    ``FittedClassifiers``, ``allele_shares``, ``knn_tuning_curve``, ``clamp_sweep``,
    ``method_accuracies``, ``fold_accuracies`` and, written last, ``summary``. The accuracies in the
    summary are measured on the held-out test samples.
    """
    raw = read_table(spark, data_dir, "raw_cells")
    outputs = Outputs(spark, output_dir)
    cleaned = outputs.save("cleaned", clean(raw))
    study = Study(select_cohort(cleaned, settings.classes), settings)
    count_ids = cache(raw.select("cellid").distinct().count)

    classifiers = study.fit_all(
        count_ids,
        lambda: save_exploration(cleaned, study, outputs),
        lambda: outputs.save("clamp_sweep", study.clamp_curve()),
        lambda: outputs.save("fold_accuracies", study.fold_accuracies()),
    )
    save_tasks = [
        lambda: classifiers.save(outputs),
        lambda: outputs.save("allele_shares", study.allele_shares),
        lambda: outputs.save("knn_tuning_curve", study.knn_curve),
        lambda: outputs.save("method_accuracies", _accuracy_by_method(study)),
    ]
    run_concurrently(spark, save_tasks)
    return outputs.save("summary", _summarise(count_ids(), study, outputs))


def _summarise(n_ids: int, study: Study, outputs: Outputs) -> DataFrame:
    """Build a single row of summary metrics from the small tables saved by the analysis."""
    counts_df, methods_df, clamps_df, folds_df = (
        outputs.read(name)
        for name in (
            "sample_counts",
            "method_accuracies",
            "clamp_sweep",
            "fold_accuracies",
        )
    )
    is_test = col("eval_set") == "test"
    sample_counts = dict(counts_df.collect())
    accuracies = dict(methods_df.filter(is_test).select("method", "accuracy").collect())
    best_clamp = clamps_df.filter(is_test).orderBy(desc("correct"), "min_ratio").first()

    def count_column(step: str) -> Column:
        return lit(sample_counts[step]).cast("long").alias(f"n_{step}")

    def accuracy_column(method: str) -> Column:
        return lit(accuracies[method]).cast("double").alias(f"{method}_accuracy")

    return summarise_folds(folds_df, study.settings.accuracy_goal).select(
        lit(n_ids).cast("long").alias("n_ids"),
        *map(count_column, ("cleaned", "cohort", "train", "test")),
        accuracy_column("tree"),
        lit(study.best_k).alias("best_k"),
        *map(accuracy_column, ("knn", "logistic", "frequency")),
        lit(best_clamp.min_ratio).alias("best_min_ratio"),
        col("mean_accuracy").alias("cv_accuracy"),
        "goal_met",
    )


def download_to_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the raw table from a download and cross-validate the frequency classifier on it.

    The analysis reads only the saved CSV, so an interrupted run resumes from there. Saves
    ``fold_accuracies`` in addition to the outputs of ``download_raw_table``.
    """
    outputs = Outputs(spark, output_dir)
    raw = download_raw_table(spark, data_dir, outputs.path)
    cleaned = stage(clean(raw))
    study = Study(select_cohort(cleaned, settings.classes), settings)
    folds_df = outputs.save("fold_accuracies", study.fold_accuracies())
    return summarise_folds(folds_df, settings.accuracy_goal).select(
        (_row_count(raw) + _row_count(outputs.read("missing_records"))).alias(
            "n_listed"
        ),
        _row_count(raw).alias("n_saved"),
        _row_count(cleaned).alias("n_cleaned"),
        _row_count(study.cohort).alias("n_cohort"),
        col("mean_accuracy").alias("cv_accuracy"),
    )
