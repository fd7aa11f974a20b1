"""Jobs that split the cohort for training and validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, count, count_if, size

from locusflow.operators.cleaning import clean_ids
from locusflow.operators.evaluation import eval_set
from locusflow.operators.sampling import stable_split
from locusflow.plans.study import Study
from locusflow.schema import class_column
from locusflow.settings import DEFAULTS, Settings
from locusflow.sources.tables import read_table


def _build_id_only_study(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Study:
    """Build a study without the allele columns, which split and fold assignment do not need."""
    return Study(
        clean_ids(read_table(spark, data_dir, "raw_cells"), settings.classes), settings
    )


def stratified_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Hold out an exact, reproducible fraction of each class as the test set."""
    return _build_id_only_study(spark, data_dir, settings).split


def approx_stratified_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Hold out roughly ``test_fraction`` of the samples; assignments are stable as data grows."""
    cohort = _build_id_only_study(spark, data_dir, settings).cohort
    return stable_split(cohort, settings.test_fraction, settings.seed)


def class_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the training and test samples per class, to check the class balance of the split."""
    split = _build_id_only_study(spark, data_dir, settings).split
    return split.groupBy(eval_set(), "descent").agg(count("*").alias("n"))


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign every cohort sample to a cross-validation fold, stratified by class."""
    return _build_id_only_study(spark, data_dir, settings).folded


def fold_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each fold's samples, in total and per class."""
    class_counts = (
        count_if(col("descent") == label).alias(class_column("n", label))
        for label in sorted(settings.classes)
    )
    folded = _build_id_only_study(spark, data_dir, settings).folded
    return folded.groupBy("fold").agg(count("*").alias("n"), *class_counts)


def bootstrap_resamples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each encoded training sample's draw counts per resample and its out-of-bag count."""
    out_of_bag_count = size("draws") - size(array_remove("draws", 0))
    bootstrap = Study.load(spark, data_dir, settings).bootstrap
    return bootstrap.select("cellid", "draws", out_of_bag_count.alias("undrawn"))


def select_holdout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cohort samples listed in the ``holdout_ids`` table."""
    ids = read_table(spark, data_dir, "holdout_ids").distinct()
    return Study.load(spark, data_dir, settings).cohort.join(ids, "cellid", "left_semi")


def anti_join_holdout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cohort samples not listed in the ``holdout_ids`` table, for training."""
    ids = read_table(spark, data_dir, "holdout_ids").distinct()
    return Study.load(spark, data_dir, settings).cohort.join(ids, "cellid", "left_anti")
