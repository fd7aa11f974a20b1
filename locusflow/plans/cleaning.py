"""Jobs that clean the raw table and report on data quality and rejected samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from locusflow.functions.descent import descent_to_label
from locusflow.operators import cleaning, quality
from locusflow.operators.merging import deduplicate_repeated_keys
from locusflow.schema import SLOTS
from locusflow.settings import DEFAULTS, Settings
from locusflow.sources.saved import Outputs
from locusflow.sources.tables import read_table


def normalize_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate every sample's alleles to two fields, replacing invalid ones with null."""
    normalized = cleaning.normalize_alleles(read_table(spark, data_dir, "raw_cells"))
    return deduplicate_repeated_keys(normalized, "cellid")


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fully typed samples regardless of ancestry, with alleles truncated to two fields."""
    return cleaning.complete_cases(read_table(spark, data_dir, "raw_cells")).distinct()


def map_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sample with the descent that its ancestry text starts with, if any."""
    samples = (
        read_table(spark, data_dir, "raw_cells").select("cellid", "ancestry").distinct()
    )
    return cleaning.label_descent(samples)


def map_descent_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sample using the ``descent_rules`` table; later rules override earlier ones."""
    raw, rules = (
        read_table(spark, data_dir, name) for name in ("raw_cells", "descent_rules")
    )
    return cleaning.apply_descent_rules(raw, rules)


def clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table: one row per sample with a descent and six valid, prefixed alleles."""
    return cleaning.clean(read_table(spark, data_dir, "raw_cells"))


def filter_cohort(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the cleaned samples of the two classes, with their numeric labels."""
    cohort = cleaning.clean(read_table(spark, data_dir, "raw_cells"), settings.classes)
    label = descent_to_label(col("descent"), settings.classes).alias("label")
    return cohort.select("cellid", "descent", label, *SLOTS)


def allele_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each allele column: missing, invalid and rewritten values, and most common error."""
    return quality.profile_slots(read_table(spark, data_dir, "raw_cells"))


def unmatched_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ancestry texts that match no descent, to help prioritise new rules."""
    return quality.unmatched_ancestries(read_table(spark, data_dir, "raw_cells"))


def rejected_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return why cleaning rejects each sample, also saved with raw values as ``rejected_cells``."""
    rejected = quality.rejected_samples(read_table(spark, data_dir, "raw_cells"))
    saved = Outputs(spark, output_dir).save("rejected_cells", rejected)
    return saved.select("cellid", "reason", "bad_slots", "has_descent")


def stage_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the samples that remain after each step from raw rows to the training set."""
    raw = read_table(spark, data_dir, "raw_cells")
    return quality.count_stages(raw, settings.classes, settings.test_fraction)
