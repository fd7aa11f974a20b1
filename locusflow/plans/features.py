"""Jobs that select the feature vocabulary and encode samples with it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, translate

from locusflow.operators.evaluation import split_slices
from locusflow.operators.frequencies import (
    carrier_frequencies,
    rank_alleles,
    samples_dropped_by_size,
    unpivot_alleles,
)
from locusflow.operators.joins import semi_join
from locusflow.plans.study import Study
from locusflow.schema import safe_name
from locusflow.settings import DEFAULTS, Settings
from locusflow.sources.saved import Outputs
from locusflow.storage.scratch import stage


def top_vocabulary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the top training alleles by carrier count and derive their feature column names."""
    feature_name = translate(lower("allele"), "-*:", "___").alias("feature_name")
    top = Study.load(spark, data_dir, settings).top_alleles
    return top.select("rank", "allele", feature_name, "n", "percentage")


def vocabulary_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the samples that would have no features at each possible vocabulary size."""
    study = Study.load(spark, data_dir, settings)
    ranked = rank_alleles(carrier_frequencies(study.training).select("allele", "n"))
    return samples_dropped_by_size(study.split, ranked).select(
        col("rank").alias("vocabulary_size"), "allele", "train_dropped", "test_dropped"
    )


def semi_join_vocabulary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the encoding in long format: one row per cohort slot with a vocabulary allele."""
    study = Study.load(spark, data_dir, settings)
    slots = semi_join(
        unpivot_alleles(study.split), stage(study.top_alleles.select("allele"))
    )
    return slots.select("cellid", "descent", "is_test", "slot", "allele")


def multi_hot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Multi-hot encode each sample as a string with one flag per vocabulary allele."""
    study = Study.load(spark, data_dir, settings)
    return study.encoded.select(
        "cellid", "is_test", "label", study.vocabulary.flags().alias("flags")
    )


def pivot_alleles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Encode each sample as a wide row, with one 0/1 column per vocabulary allele."""
    study = Study.load(spark, data_dir, settings)
    return study.vocabulary.widen(study.encoded, ["cellid", "is_test", "label"])


def encode_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the wide tables ``train_features`` and ``test_features``, and return column totals.

    Both tables share a schema based on the training vocabulary, so any tool can fit on one and
    predict on the other. The totals are computed from the written files to validate the output.
    """
    study = Study.load(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    vocabulary = study.vocabulary

    def save_and_summarise(split_name: str) -> DataFrame:
        wide = vocabulary.widen(
            study.encoded.filter(split_slices()[split_name]), ["cellid", "label"]
        )
        totals = vocabulary.column_totals(outputs.save(f"{split_name}_features", wide))
        return totals.select(lit(split_name).alias("eval_set"), "*")

    totals = save_and_summarise("train").unionByName(save_and_summarise("test"))
    return totals.withColumnRenamed(
        "label_ones", f"{safe_name(settings.classes[1])}_ones"
    )
