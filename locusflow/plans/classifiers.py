"""Jobs for the classifiers on encoded samples: tree, nearest neighbours and logistic regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit

from locusflow.functions.literals import array_literal, create_local_dataframe
from locusflow.models.logistic import evaluate_per_group, fit_per_group, fit_resamples
from locusflow.operators.encoding import Vocabulary
from locusflow.operators.evaluation import accuracy_by_set
from locusflow.operators.frequencies import (
    allele_copies,
    carrier_frequencies,
    percentage,
    top_alleles,
)
from locusflow.operators.patterns import count_patterns, out_of_bag_patterns
from locusflow.plans.study import Study
from locusflow.schema import class_column
from locusflow.settings import DEFAULTS, Settings
from locusflow.sources.saved import Outputs
from locusflow.storage.scratch import stage

SWEPT_VOCABULARY_SIZES = (25, 50, 100, 200, 400)


def tree_nodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the pruned classification tree and return its splits and leaves."""
    return Study.load(spark, data_dir, settings).tree.node_table(spark)


def tree_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the pruned classification tree and return one human-readable rule per leaf."""
    return Study.load(spark, data_dir, settings).tree.rule_table(spark)


def tree_predict(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the tree's leaf node and prediction for every encoded sample."""
    study = Study.load(spark, data_dir, settings)
    prob_col = class_column("p", settings.classes[1])
    predictions = study.tree.predict(study.encoded)
    return predictions.select(
        "cellid", "is_test", "descent", "node_id", prob_col, "predicted_descent"
    )


def tree_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the tree's training and test accuracy, and save the tree as ``tree_nodes``."""
    study = Study.load(spark, data_dir, settings)
    Outputs(spark, output_dir).save("tree_nodes", study.tree.node_table(spark))
    leaf_count = lit(len(study.tree.leaves)).alias("leaves")
    metrics = accuracy_by_set(study.tree.predict(study.encoded))
    return metrics.select("eval_set", leaf_count, "n", "correct", "accuracy")


def tree_split_prevalence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the test-set prevalence of the tree's split alleles between the classes."""
    study = Study.load(spark, data_dir, settings)
    splits = (
        study.tree.node_table(spark)
        .groupBy(col("split_allele").alias("allele"))
        .agg(F.min("depth").alias("depth"))
        .dropna()
    )
    test = study.split.filter("is_test")
    counts, percentages = {}, {}
    for label in settings.classes:
        name = class_column("n", label)
        count = count_if(col("descent") == label)
        counts[name] = count.alias(name)
        percentages[class_column("percentage", label)] = percentage(
            name, test.agg(count).scalar()
        )
    carriers = allele_copies(test).groupBy("allele").agg(*counts.values())
    return (
        splits.join(carriers, "allele", "left")
        .fillna(0, list(counts))
        .withColumns(percentages)
    )


def knn_predict(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each encoded test sample with exact k-NN, for every configured k."""
    study = Study.load(spark, data_dir, settings)
    knn = study.neighbours(settings.neighbour_counts)
    vote_cols = (
        col(f"votes{label}").alias(class_column("votes", descent))
        for label, descent in enumerate(settings.classes)
    )
    predictions = knn.predict(study.encoded.filter("is_test"), study.patterns)
    return predictions.select("cellid", "k", "radius", *vote_cols, "predicted_descent")


def approx_knn_predict(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, k: int = 15
) -> DataFrame:
    """Classify the encoded test samples with k-NN for a fixed k, skipping the expensive tuning.

    The neighbour search is still exact: it runs in linear time, so there is nothing to gain
    from an approximate index.
    """
    study = Study.load(spark, data_dir, settings)
    predictions = study.neighbours([k]).predict(
        study.encoded.filter("is_test"), study.patterns
    )
    return predictions.select("cellid", "descent", "predicted_descent")


def knn_tuning_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the bootstrap accuracy and kappa for each candidate k, and flag the best one."""
    return Study.load(spark, data_dir, settings).knn_curve


def knn_best_k(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the k selected by tuning, with its bootstrap accuracy and kappa."""
    return knn_tuning_curve(spark, data_dir, settings).filter("is_best").drop("is_best")


def knn_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune k, save the curve as ``knn_tuning_curve``, and compute the tuned classifier's accuracy.

    A training sample is its own nearest neighbour, so only the test accuracy is a fair estimate.
    """
    study = Study.load(spark, data_dir, settings)
    metrics = study.knn_accuracy()
    Outputs(spark, output_dir).save("knn_tuning_curve", study.knn_curve)
    return metrics.select(
        "eval_set", lit(study.best_k).alias("k"), "n", "correct", "accuracy"
    )


def logistic_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit an unpenalised logistic regression on the vocabulary and return its coefficients."""
    return Study.load(spark, data_dir, settings).logistic.coefficient_table(spark)


def logistic_predict(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each encoded sample's predicted class and probability of the second class."""
    study = Study.load(spark, data_dir, settings)
    prob_col = class_column("p", settings.classes[1])
    predictions = study.logistic.predict(study.encoded)
    return predictions.select(
        "cellid", "is_test", "descent", prob_col, "predicted_descent"
    )


def logistic_evaluation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the logistic regression's training and test accuracy."""
    study = Study.load(spark, data_dir, settings)
    return accuracy_by_set(study.logistic.predict(study.encoded))


def logistic_bootstrap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refit the logistic regression on each resample and evaluate it on the out-of-bag samples."""
    study = Study.load(spark, data_dir, settings)
    resample_ids = range(1, settings.resamples + 1)
    out_of_bag = out_of_bag_patterns(study.resampled_patterns)
    fits = fit_resamples(
        study.resampled_patterns, settings.resamples, len(study.vocabulary)
    )
    resamples_df = create_local_dataframe(
        spark, [(i,) for i in resample_ids], "resample int"
    )
    metrics = evaluate_per_group(out_of_bag, "resample", fits)
    return resamples_df.join(metrics, "resample", "left").fillna(0, "n")


def vocabulary_size_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    sizes: Sequence[int] = SWEPT_VOCABULARY_SIZES,
) -> DataFrame:
    """Refit the logistic regression with several vocabulary sizes for model selection.

    Each vocabulary is a prefix of the largest, so the samples are encoded once and all the
    models are fitted in the same passes over the data.
    """
    study = Study.load(spark, data_dir, settings)
    group = "vocabulary_size"
    vocab = Vocabulary.from_ranks(
        top_alleles(carrier_frequencies(study.training), max(sizes))
    )
    encoded = (
        vocab.encode(study.split, settings.classes)
        .withColumn(group, explode(array_literal(sizes, "int")))
        .withColumn("features", F.filter("features", lambda rank: rank <= col(group)))
        .filter(F.size("features") > 0)
    )
    patterns = stage(count_patterns(encoded, by=[group, "is_test"]))
    training = patterns.filter(~col("is_test"))
    test = patterns.filter("is_test")

    fits = fit_per_group(training, group, sizes, len(vocab))
    losses = {size: fit.log_loss for size, fit in fits.items()}
    rows = [(size, min(size, len(vocab)), losses.get(size)) for size in sizes]
    train_counts = training.groupBy(group).agg(expr("sum(n0 + n1)").alias("n_train"))
    return (
        create_local_dataframe(
            spark, rows, f"{group} int, features int, train_log_loss double"
        )
        .join(train_counts, group, "left")
        .join(evaluate_per_group(test, group, fits), group, "left")
        .withColumnsRenamed({"n": "n_test", "accuracy": "test_accuracy"})
        .fillna(0, ["n_train", "n_test"])
        .select(
            group, "features", "n_train", "n_test", "train_log_loss", "test_accuracy"
        )
    )
