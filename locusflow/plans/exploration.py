"""Exploratory jobs on the cleaned samples: group sizes and allele frequencies."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from locusflow.operators import frequencies
from locusflow.operators.cleaning import clean, clean_ids, select_cohort
from locusflow.operators.evaluation import count_slices, eval_set, split_slices
from locusflow.operators.frequencies import (
    carrier_frequencies,
    rank_alleles,
    top_alleles,
)
from locusflow.operators.panels import build_greedy_panels
from locusflow.plans.study import Study
from locusflow.schema import DESCENTS, SLOTS, UNDEFINED, class_column
from locusflow.settings import DEFAULTS, Settings
from locusflow.sources.saved import Outputs
from locusflow.sources.tables import read_table
from locusflow.storage.scratch import stage

PREVIEW_ROWS = 6
TOP_PER_CLASS = 5

# Default allele for the prevalence report, chosen because it tends to separate the default classes.
MARKER_ALLELE = "HLA-C*07:01"


def _read_cleaned_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_table(spark, data_dir, "raw_cells"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first few cleaned samples, ordered by ``cellid``."""
    return _read_cleaned_samples(spark, data_dir).orderBy("cellid").limit(PREVIEW_ROWS)


def descent_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned samples per descent and rank the descents by count."""
    return frequencies.count_descents(
        clean_ids(read_table(spark, data_dir, "raw_cells"))
    )


def unpivot_alleles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unpivot the cohort to one row per sample and slot."""
    return frequencies.unpivot_alleles(Study.load(spark, data_dir, settings).cohort)


def distinct_carriers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct alleles of each cohort sample with their copy counts."""
    return frequencies.allele_copies(Study.load(spark, data_dir, settings).cohort)


def carrier_frequency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank alleles by their carrier count in the training set."""
    carriers = carrier_frequencies(Study.load(spark, data_dir, settings).training)
    return rank_alleles(carriers.select("allele", "n", "percentage"))


def carrier_frequency_by_class(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank alleles by their carrier count within each class of the training set."""
    carriers = carrier_frequencies(
        Study.load(spark, data_dir, settings).training, ["descent"]
    )
    return rank_alleles(carriers.drop("occurrences"), within="descent")


def top_per_class(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each class's top alleles by carrier count, with their rank in the other class."""
    ranked = carrier_frequency_by_class(spark, data_dir, settings)
    class_a, class_b = settings.classes
    other_class = when(col("descent") == class_a, class_b).otherwise(class_a)
    other_ranks = ranked.select(
        other_class.alias("descent"), "allele", col("rank").alias("other_rank")
    )
    return (
        ranked.filter(col("rank") <= TOP_PER_CLASS)
        .join(other_ranks, ["descent", "allele"], "left")
        .select("descent", "rank", "allele", "n", "percentage", "other_rank")
    )


def allele_prevalence(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    allele: str = MARKER_ALLELE,
) -> DataFrame:
    """Compute one allele's carrier rate per class in the training and test sets."""
    split = Study.load(spark, data_dir, settings).split
    carrier_count = count_if(array_contains(array(*SLOTS), allele))
    return (
        split.groupBy(eval_set(), "descent")
        .agg(carrier_count.alias("n"), count("*").alias("class_size"))
        .filter("n > 0")
        .withColumn("percentage", frequencies.percentage("n", "class_size"))
    )


def carrier_frequency_all_descents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count carriers and occurrences per allele and descent, without a train/test split."""
    carriers = carrier_frequencies(
        stage(_read_cleaned_samples(spark, data_dir).drop("cellid")), ["descent"]
    )
    return carriers.withColumnRenamed("n", "carriers")


def homozygosity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the homozygosity rate per descent and locus."""
    return frequencies.homozygosity(_read_cleaned_samples(spark, data_dir))


def population_allele_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Greedily select a small panel of vaccine target alleles that covers most of each descent.

    Samples of undefined descent are excluded. The rest are also pooled into an ``all`` group.
    """
    defined_descents = [label for label in DESCENTS if label != UNDEFINED]
    cleaned = clean(read_table(spark, data_dir, "raw_cells"), defined_descents)
    samples = stage(
        cleaned.select("descent", array_distinct(array(*SLOTS)).alias("alleles"))
    )
    members = samples.withColumn("descent", explode(array("descent", lit("all"))))
    return build_greedy_panels(members, settings.panel_coverage)


def approx_distinct_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct allele and genotype counts per descent, for model sizing."""
    return frequencies.estimate_diversity(_read_cleaned_samples(spark, data_dir))


def approx_top_vocabulary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview the vocabulary from the whole cohort in one job, without a train/test split.

    The counts are exact. Allele cardinality is low enough for map-side aggregation, which costs no
    more than a frequent-items sketch and, unlike a sketch, is merged in parallel.
    """
    cohort = Study.load(spark, data_dir, settings).cohort
    top = top_alleles(
        carrier_frequencies(cohort).select("allele", "n"), settings.vocabulary_size
    )
    return top.select("rank", "allele", "n")


def save_exploration(cleaned: DataFrame, study: Study, outputs: Outputs) -> DataFrame:
    """Save ``sample_counts``, ``preview`` and ``exploration`` from materialised cleaned samples.

    Returns ``exploration``, which has one ranked section for the descents, one for the top training
    alleles by carrier count, and one for the top alleles of each class.
    """
    counters = {"n": lit(True)}
    counts = count_slices(
        cleaned, "stage", {"cleaned": lit(True)}, counters
    ).unionByName(
        count_slices(
            study.split, "stage", {"cohort": lit(True), **split_slices()}, counters
        )
    )
    outputs.save("sample_counts", counts)
    outputs.save("preview", cleaned.orderBy("cellid").limit(PREVIEW_ROWS))

    def build_section(df: DataFrame, name: str, item_col: str) -> DataFrame:
        columns = (
            lit(name).alias("section"),
            "rank",
            col(item_col).alias("item"),
            "n",
            "percentage",
        )
        return df.select(*columns)

    descents = frequencies.count_descents(cleaned).withColumn("percentage", lit(None))
    by_class = carrier_frequencies(study.training, ["descent"])
    top_by_class = stage(top_alleles(by_class, TOP_PER_CLASS, within="descent"))
    sections = [
        build_section(descents, "descents", "descent"),
        build_section(study.top_alleles, "top_alleles", "allele"),
    ]
    for label in study.settings.classes:
        class_alleles = top_by_class.filter(col("descent") == label)
        sections.append(
            build_section(class_alleles, class_column("top", label), "allele")
        )
    return outputs.save("exploration", reduce(DataFrame.unionByName, sections))


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report descent sizes and top alleles, and save them with sample counts and a preview."""
    cleaned = stage(_read_cleaned_samples(spark, data_dir))
    study = Study(select_cohort(cleaned, settings.classes), settings)
    return save_exploration(cleaned, study, Outputs(spark, output_dir))
