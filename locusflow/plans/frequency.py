"""Jobs that fit, tune and validate the relative-frequency classifier."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
)

from locusflow.functions.alleles import is_homozygous
from locusflow.functions.conditions import any_of
from locusflow.functions.literals import array_literal
from locusflow.models.frequency import FrequencyClassifier, mask_homozygous_duplicates
from locusflow.operators.cleaning import clean
from locusflow.operators.evaluation import (
    accuracy_by_set,
    class_slices,
    count_slices,
    is_correct,
    mark_best,
    summarise_folds,
    with_accuracy,
)
from locusflow.operators.frequencies import percentage, unpivot_alleles
from locusflow.operators.joins import lookup_join
from locusflow.operators.sampling import mark_holdout, stratified_folds
from locusflow.plans.study import Study
from locusflow.schema import DESCENTS, LOCUS_SLOTS, UNDEFINED, safe_name
from locusflow.settings import DEFAULTS, Settings
from locusflow.sources.tables import read_table
from locusflow.storage.scratch import stage

SCORE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2000


def frequency_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the model and return each training allele's occurrence count and per-class shares."""
    study = Study.load(spark, data_dir, settings)
    return study.frequency.fit(study.training).select(
        "allele", "n", *study.frequency.share_columns
    )


def join_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join every slot of every cohort sample to its allele's shares, to explain the predictions."""
    study = Study.load(spark, data_dir, settings)
    model = study.allele_shares.select("allele", "n", *study.frequency.share_columns)
    slots = lookup_join(unpivot_alleles(study.split), model, ["allele"])
    return slots.select("cellid", "slot", "is_test", *model.columns)


def frequency_predict(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score and classify every cohort sample with the model fitted on the training set."""
    study = Study.load(spark, data_dir, settings)
    correct_flag = is_correct().cast("int").alias("ok")
    return study.frequency.decide(study.evidence).select(
        "cellid",
        "is_test",
        "descent",
        *study.frequency.score_columns,
        "predicted_descent",
        correct_flag,
    )


def frequency_evaluation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the classifier's accuracy on the training and test sets."""
    study = Study.load(spark, data_dir, settings)
    return accuracy_by_set(study.frequency.decide(study.evidence))


def holdout_evaluation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit without the samples in ``holdout_ids``, and compute per-class accuracy on them."""
    study = Study.load(spark, data_dir, settings)
    split = stage(
        mark_holdout(study.cohort, read_table(spark, data_dir, "holdout_ids"))
    )
    is_test = col("is_test")
    predictions = study.frequency.predict(
        split, stage(study.frequency.fit(split.filter(~is_test)))
    )
    counters = {"n_train": ~is_test, "n": is_test, "correct": is_test & is_correct()}
    return with_accuracy(
        count_slices(predictions, "descent", class_slices(settings.classes), counters)
    )


def clamp_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute accuracy for each lower bound on the shares, which stops one zero from dominating."""
    return Study.load(spark, data_dir, settings).clamp_curve()


def frequency_cv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-validate the classifier on the whole cohort and return the accuracy per fold."""
    return Study.load(spark, data_dir, settings).fold_accuracies()


def cv_mean_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean cross-validated accuracy and whether it meets the accuracy goal."""
    return summarise_folds(
        frequency_cv(spark, data_dir, settings), settings.accuracy_goal
    )


def frequency_cv_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return out-of-fold predictions, for inspecting errors and suspect ancestry labels."""
    study = Study.load(spark, data_dir, settings)
    score_cols = study.frequency.score_columns
    predictions = study.frequency.decide(study.out_of_fold_evidence)
    return predictions.select(
        "cellid", "fold", "descent", "known_slots", *score_cols, "predicted_descent"
    )


def clamp_sweep_cv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune the lower bound on the shares by cross-validation; ties go to the smallest bound."""
    study = Study.load(spark, data_dir, settings)
    curve = (
        study.frequency.sweep(
            study.out_of_fold_evidence, settings.min_ratios, by="fold"
        )
        .groupBy("step", "min_ratio")
        .agg(F.sum("correct").alias("correct"), avg("accuracy").alias("mean_accuracy"))
    )
    return mark_best(curve, "step", "mean_accuracy", prefer=F.min)


def homozygote_weighting_cv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare counting a homozygous allele ``twice`` and ``once``, on the same folds."""
    study = Study.load(spark, data_dir, settings)
    folded = study.folded.withColumn(
        "homozygous", any_of(map(is_homozygous, LOCUS_SLOTS))
    )
    variants = folded.withColumn("weighting", lit("twice")).unionByName(
        mask_homozygous_duplicates(folded).withColumn("weighting", lit("once"))
    )
    predictions = study.frequency.decide(
        study.frequency.attach_out_of_fold(variants, ["weighting"])
    )
    counters = {
        "correct": is_correct(),
        "n_homozygous": col("homozygous"),
        "correct_homozygous": col("homozygous") & is_correct(),
    }
    per_fold = predictions.groupBy("weighting", "fold").agg(
        count("*").alias("n"),
        *(count_if(cond).alias(name) for name, cond in counters.items()),
    )
    totals = (F.sum(name).alias(name) for name in counters)
    mean_accuracy = avg("accuracy").alias("mean_accuracy")
    return with_accuracy(per_fold).groupBy("weighting").agg(mean_accuracy, *totals)


def frequency_multiclass_cv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-validate the classifier on all defined descents and return the confusion matrix."""
    defined_descents = [label for label in DESCENTS if label != UNDEFINED]
    samples = clean(read_table(spark, data_dir, "raw_cells"), defined_descents)
    folded = stratified_folds(samples, settings.folds, settings.seed)
    # Exclude descents with no samples from the classes so that they cannot win ties.
    observed_descents = sorted(
        row.descent for row in folded.select("descent").distinct().collect()
    )
    classifier = FrequencyClassifier(observed_descents or defined_descents)
    class_size = F.sum("n").over(Window.partitionBy("descent"))
    return (
        classifier.decide(classifier.attach_out_of_fold(folded))
        .groupBy("descent", "predicted_descent")
        .agg(count("*").alias("n"))
        .withColumn("percentage", percentage("n", class_size))
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate percentiles of the normalised out-of-fold score, to show class separation.

    Samples whose scores are both 0 have no normalised score and are excluded.
    """
    score_a, score_b = map(col, FrequencyClassifier(settings.classes).score_columns)
    share_col = f"{safe_name(settings.classes[1])}_share"
    quantiles = percentile_approx(
        share_col, [p / 100 for p in SCORE_PERCENTILES], _PERCENTILE_ACCURACY
    )
    percentile = get(array_literal(SCORE_PERCENTILES, "int"), "position").alias(
        "percentile"
    )
    return (
        frequency_cv_predictions(spark, data_dir, settings)
        .withColumn(share_col, try_divide(score_b, score_a + score_b))
        .groupBy("descent")
        .agg(count(share_col).alias("n"), quantiles.alias("quantiles"))
        .select("descent", "n", posexplode("quantiles").alias("position", share_col))
        .select("descent", percentile, "n", share_col)
    )
