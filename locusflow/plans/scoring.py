"""Jobs that run batch inference on new data and incrementally update the frequency model.

The frequency model is fitted on the whole cohort here, since no test set is needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, size, when

from locusflow.functions.alleles import is_fully_typed
from locusflow.models.fitted import FittedClassifiers
from locusflow.models.incremental import IncrementalModel
from locusflow.operators.cleaning import (
    complete_cases,
    label_descent,
    mark_complete,
    prefix_loci,
    select_usable_rows,
)
from locusflow.operators.frequencies import find_unknown_alleles
from locusflow.operators.merging import latest_per_key
from locusflow.plans.study import Study
from locusflow.schema import SLOTS, UNDEFINED
from locusflow.settings import DEFAULTS, Settings
from locusflow.sources.responses import flatten_responses, usable_records
from locusflow.sources.saved import Outputs
from locusflow.sources.tables import read_table
from locusflow.storage.scratch import stage


def predict_unknown_descent(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify the fully typed samples whose ancestry is undefined, unrecognised or missing."""
    study = Study.load(spark, data_dir, settings)
    labelled = label_descent(read_table(spark, data_dir, "raw_cells"))
    unknown = labelled.filter(coalesce("descent", lit(UNDEFINED)) == UNDEFINED)
    samples = prefix_loci(complete_cases(unknown.select("cellid", *SLOTS)).distinct())
    predictions = study.frequency.predict(
        samples, stage(study.frequency.fit(study.cohort))
    )
    score_cols = study.frequency.score_columns
    return predictions.select("cellid", "known_slots", *score_cols, "predicted_descent")


def score_new_subjects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each new subject's descent from their latest complete typing.

    Saves the model as ``allele_shares`` and the result as ``predictions``. Typings that are
    incomplete or have no subject ID are rejected and saved as ``refused_typings``.
    """
    study = Study.load(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    model = outputs.save("allele_shares", study.frequency.fit(study.cohort))

    typings = read_table(spark, data_dir, "new_typings")
    reason = when(~is_fully_typed(), "incomplete").when(
        isnull("subject_id"), "no_subject"
    )
    rejected = typings.withColumn("reason", reason).dropna(subset="reason")
    outputs.save("refused_typings", rejected.distinct())

    valid = complete_cases(typings.dropna(subset="subject_id").drop("received_at"))
    latest = prefix_loci(
        latest_per_key(valid, ["subject_id"], ["typed_at", "typing_id"])
    )
    predictions = study.frequency.predict(latest, model).select(
        "subject_id", "typing_id", *study.frequency.score_columns, "predicted_descent"
    )
    return outputs.save("predictions", predictions)


def classify_new_typings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save the tree, k-NN and logistic models, then classify new typings with them.

    The models are fitted on the training set and reloaded from storage before scoring.
    The output of ``classify_typings`` is saved as ``typing_predictions`` and returned.
    """
    outputs = Outputs(spark, output_dir)
    Study.load(spark, data_dir, settings).fit_all().save(outputs)
    typings = read_table(spark, data_dir, "new_typings")
    predictions = classify_typings(typings, FittedClassifiers.load(outputs))
    return outputs.save("typing_predictions", predictions)


def classify_typings(typings: DataFrame, classifiers: FittedClassifiers) -> DataFrame:
    """Return one row per typing with its ``vocabulary_alleles`` count and each model's prediction.

    The count is null unless all six alleles are valid. If it is null or 0, the predictions are
    null.
    """
    flagged = mark_complete(typings.select("typing_id", "subject_id", *SLOTS))
    feature_count = when(col("is_complete"), size("features")).alias(
        "vocabulary_alleles"
    )
    encoded = stage(
        classifiers.vocabulary.encode(flagged, classifiers.classes, keep_empty=True)
        .select("typing_id", "subject_id", feature_count, "features")
        .distinct()
    )
    has_features = size("features") > 0
    scored = classifiers.predict(encoded.filter(has_features))
    unscored = encoded.filter(~has_features)
    return scored.unionByName(unscored, allowMissingColumns=True).drop("features")


def unseen_alleles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find alleles in new typings that the model has not seen, a sign that it needs refitting."""
    typings = complete_cases(read_table(spark, data_dir, "new_typings"))
    cohort = select_usable_rows(
        read_table(spark, data_dir, "raw_cells"), settings.classes
    )
    return find_unknown_alleles(prefix_loci(typings), prefix_loci(cohort))


def frequency_model_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally merge downloaded records into the saved ``allele_shares`` model.

    The result is equivalent to a full refit. The first run builds the model from ``raw_cells``.
    Returns each allele's occurrence count before and after the merge, and its updated shares.
    """
    model = IncrementalModel(Outputs(spark, output_dir), settings.classes)
    before = model.start_from(read_table(spark, data_dir, "raw_cells"))
    responses = flatten_responses(read_table(spark, data_dir, "cell_responses"))
    after = model.apply(usable_records(responses))
    return (
        before.select("allele", col("n").alias("n_before"))
        .join(
            after.select("allele", "n", *model.classifier.share_columns),
            "allele",
            "full",
        )
        .fillna(0, ["n_before", "n"])
    )
