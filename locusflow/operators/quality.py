"""Data quality reports on which records cleaning drops, and why."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from locusflow.functions.alleles import (
    is_fully_typed,
    is_valid_allele,
    normalize_allele,
)
from locusflow.functions.literals import create_local_dataframe
from locusflow.operators.cleaning import label_descent, mark_complete
from locusflow.operators.joins import lookup_join
from locusflow.operators.merging import deduplicate_repeated_keys
from locusflow.operators.ranking import add_row_number
from locusflow.schema import RAW_COLUMNS, SLOTS, class_column
from locusflow.storage.scratch import stage


def profile_slots(raw: DataFrame) -> DataFrame:
    """Count the missing, invalid, valid and rewritten values per slot in deduplicated samples.

    Values are aggregated first so that each distinct value is validated only once.
    """
    samples = deduplicate_repeated_keys(raw.select("cellid", *SLOTS), "cellid")
    values = samples.unpivot([], list(SLOTS), "slot", "value")
    all_slots = create_local_dataframe(
        raw.sparkSession, [(slot,) for slot in SLOTS], "slot string"
    )
    value_counts = (
        values.groupBy("slot", "value")
        .count()
        .withColumn("allele", normalize_allele("value"))
        .unionByName(all_slots, allowMissingColumns=True)
    )
    value = col("value")
    allele = col("allele")
    count = col("count")
    is_invalid = value.isNotNull() & allele.isNull()
    conditions = {
        "n_missing": value.isNull(),
        "n_invalid": is_invalid,
        "n_valid": allele.isNotNull(),
        "n_rewritten": allele != value,
    }
    return value_counts.groupBy("slot").agg(
        *(
            zeroifnull(F.sum(when(cond, count))).alias(name)
            for name, cond in conditions.items()
        ),
        count_distinct(allele).alias("n_alleles"),
        F.min(when(is_invalid, struct(-count, value)))["value"].alias("top_invalid"),
    )


def unmatched_ancestries(raw: DataFrame) -> DataFrame:
    """Rank the ancestry values that map to no descent by their number of fully typed samples."""
    unmatched = label_descent(raw).filter(isnotnull("ancestry") & isnull("descent"))
    samples = unmatched.select(
        "cellid", "ancestry", is_fully_typed().alias("is_complete")
    )
    ancestry_counts = (
        samples.distinct()
        .groupBy("ancestry")
        .agg(F.count("*").alias("n"), count_if("is_complete").alias("n_complete"))
    )
    return add_row_number(ancestry_counts, [desc("n_complete"), "ancestry"], "rank")


def rejected_samples(raw: DataFrame) -> DataFrame:
    """Return the samples dropped by cleaning, with ``reason``, ``bad_slots``, ``has_descent``."""
    bad_slots = concat_ws(
        ",", *(when(is_valid_allele(s), None).otherwise(s) for s in SLOTS)
    )
    reason = when(col("bad_slots") != "", "incomplete").otherwise("unlabelled")
    return (
        label_descent(raw.select(*RAW_COLUMNS))
        .filter(isnull("descent") | ~is_fully_typed())
        .distinct()
        .withColumns({"bad_slots": bad_slots, "has_descent": isnotnull("descent")})
        .withColumn("reason", reason)
        .drop("descent")
    )


def count_stages(
    raw: DataFrame, classes: Sequence[str], test_fraction: Fraction
) -> DataFrame:
    """Count the records remaining after each stage, from raw rows to per-class training samples.

    The stratified split sizes are derived from the class sizes, so no actual split is performed.
    """
    labelled = label_descent(raw).withColumn("is_complete", is_fully_typed())
    samples = labelled.groupBy("cellid", "is_complete", "descent").count()
    is_complete = col("is_complete")
    descent = col("descent")

    def get_train_size(size: Column) -> Column:
        train_fraction = 1 - test_fraction
        return call_function(
            "div", size * train_fraction.numerator, lit(train_fraction.denominator)
        )

    sizes = {
        label: count_if(is_complete & (descent == label)) for label in sorted(classes)
    }
    train_sizes = {
        class_column("train", label): get_train_size(size)
        for label, size in sizes.items()
    }
    counts = {
        "rows": zeroifnull(F.sum("count")),
        "ids": F.count("*"),
        "complete": count_if(is_complete),
        "cleaned": count_if(is_complete & descent.isNotNull()),
        "cohort": sum(sizes.values()),
        "train": sum(train_sizes.values()),
        "test": sum(sizes.values()) - sum(train_sizes.values()),
        **train_sizes,
    }
    totals = samples.agg(*(count.alias(name) for name, count in counts.items()))
    return totals.unpivot([], list(counts), "stage", "n")


def _filter_lines_with_id(lines: DataFrame) -> DataFrame:
    return lines.filter(~col("malformed") & (col("cellid") != ""))


def find_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Return the ids found on multiple parsed CSV lines, with raw and cleaned version counts."""
    versions = _filter_lines_with_id(lines).groupBy("file_name", *RAW_COLUMNS).count()
    labelled = label_descent(
        mark_complete(versions.withColumn("raw", struct(*RAW_COLUMNS)))
    )
    is_valid = col("is_complete") & isnotnull("descent")
    return (
        labelled.groupBy("cellid")
        .agg(
            F.sum("count").alias("n_lines"),
            count_distinct("file_name").alias("n_files"),
            count_distinct("raw").alias("raw_versions"),
            count_distinct(when(is_valid, struct("descent", *SLOTS))).alias(
                "clean_versions"
            ),
        )
        .filter(col("n_lines") > 1)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Clean parsed CSV lines and add a rejection ``reason``, which is null for valid lines.

    The first matching reason is used, in this order: ``malformed``, ``missing_id``,
    ``conflicting_id`` (lines with the same id differ in raw values), ``incomplete``, ``unlabelled``.
    """
    versions = (
        _filter_lines_with_id(lines)
        .select(*RAW_COLUMNS)
        .distinct()
        .groupBy("cellid")
        .count()
    )
    conflicts = stage(
        versions.filter(col("count") > 1).withColumnRenamed("count", "versions")
    )
    reason = (
        when(col("malformed"), "malformed")
        .when(isnull("cellid") | (col("cellid") == ""), "missing_id")
        .when(isnotnull("versions"), "conflicting_id")
        .when(~col("is_complete"), "incomplete")
        .when(isnull("descent"), "unlabelled")
    )
    labelled = label_descent(mark_complete(lookup_join(lines, conflicts, ["cellid"])))
    return labelled.withColumn("reason", reason).drop("versions", "is_complete")
