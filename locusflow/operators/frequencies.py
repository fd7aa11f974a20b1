"""Descent, allele and genotype frequencies for cleaned samples.

A *carrier* is a sample with at least one copy of an allele. An *occurrence* is a slot that holds
the allele, so a homozygous sample counts as one carrier and two occurrences.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    least,
    lit,
    posexplode,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from locusflow.functions.alleles import carried_alleles, is_homozygous
from locusflow.operators.joins import lookup_join
from locusflow.operators.ranking import add_row_number, top_n_rows, suffix_sums
from locusflow.schema import DESCENTS, LOCUS_SLOTS, SLOTS
from locusflow.storage.scratch import stage

# 2**14 registers give a relative standard error of 0.8%.
_HLL_PRECISION = 14


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is 0."""
    part = col(part) if isinstance(part, str) else part
    return try_divide(part * 100.0, total)


def unpivot_alleles(samples: DataFrame) -> DataFrame:
    """Unpivot to six rows per sample with ``slot`` and ``allele``, keeping the other columns."""
    id_columns = [name for name in samples.columns if name not in SLOTS]
    return samples.unpivot(id_columns, list(SLOTS), "slot", "allele")


def allele_copies(samples: DataFrame) -> DataFrame:
    """Explode to one row per sample and distinct ``allele``, with ``copies`` set to 1 or 2.

    Does not shuffle.
    """
    copies = expr(" + ".join(f"int({slot} = allele)" for slot in SLOTS))
    exploded_df = samples.withColumn("allele", explode(array(carried_alleles())))
    return exploded_df.dropna(subset="allele").withColumn("copies", copies).drop(*SLOTS)


def count_descents(samples: DataFrame) -> DataFrame:
    """Count samples per descent and rank the descents by descending count."""
    counts = samples.groupBy("descent").agg(count("*").alias("n"))
    return top_n_rows(counts, [desc("n"), "descent"], len(DESCENTS))


def carrier_frequencies(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute allele frequencies per class.

    Each row has the carrier count ``n``, ``occurrences``, ``class_size`` and ``percentage``. A
    class is a distinct combination of the ``by`` columns, or the whole table if ``by`` is empty.
    """
    counts = (
        allele_copies(samples)
        .groupBy(*by, "allele")
        .agg(count("*").alias("n"), F.sum("copies").alias("occurrences"))
    )
    sizes = samples.groupBy(*by).agg(count("*").alias("class_size"))
    joined_df = (
        counts.join(sizes, list(by))
        if by
        else counts.withColumn("class_size", sizes.scalar())
    )
    return joined_df.withColumn("percentage", percentage("n", "class_size"))


def rank_alleles(frequencies: DataFrame, within: str | None = None) -> DataFrame:
    """Add ``rank`` by descending carrier count, breaking ties by allele name."""
    ranked_df = add_row_number(frequencies, [desc("n"), "allele"], "rank", within)
    return ranked_df.withColumn("rank", col("rank").cast("int"))


def top_alleles(
    frequencies: DataFrame, limit: int, within: str | None = None
) -> DataFrame:
    """Return the top ``limit`` rows of ``rank_alleles`` without ranking the full table."""
    return top_n_rows(frequencies, [desc("n"), "allele"], limit, within)


def homozygosity(samples: DataFrame) -> DataFrame:
    """Compute the count and percentage of homozygous samples per descent and locus."""
    locus_counts = (
        count_if(is_homozygous(locus)).alias(locus) for locus in LOCUS_SLOTS
    )
    return (
        samples.groupBy("descent")
        .agg(count("*").alias("n"), *locus_counts)
        .unpivot(["descent", "n"], list(LOCUS_SLOTS), "locus", "homozygous")
        .select("descent", "locus", "n", "homozygous")
        .withColumn("percentage", percentage("homozygous", "n"))
    )


def samples_dropped_by_size(
    split_df: DataFrame, ranked_alleles: DataFrame
) -> DataFrame:
    """For each rank, count the train and test samples that carry no allele up to that rank.

    A sample is dropped exactly when the vocabulary size is less than its best allele rank, so a
    count per best rank and a reverse cumulative sum cover all vocabulary sizes at once.
    """
    ranks = ranked_alleles.select("allele", "rank")
    rank_columns = {slot: f"{slot}_rank" for slot in SLOTS}
    column_mappings = [
        {"allele": slot, "rank": name} for slot, name in rank_columns.items()
    ]
    default_rank = ranks.agg(count("*") + 1).scalar().cast("int")
    best_rank = coalesce(least(*rank_columns.values()), default_rank)
    is_test = col("is_test")
    counts_by_rank = (
        lookup_join(split_df, ranks, ["allele"], column_mappings)
        .select(best_rank.alias("rank"), is_test)
        .groupBy("rank")
        .agg(
            count_if(~is_test).alias("train_dropped"),
            count_if(is_test).alias("test_dropped"),
        )
    )
    all_ranks = ranks.join(counts_by_rank, "rank", "full")
    dropped_counts = suffix_sums(all_ranks, "rank", ["train_dropped", "test_dropped"])
    return dropped_counts.dropna(subset="allele")


def estimate_diversity(samples: DataFrame) -> DataFrame:
    """Count samples and estimate distinct alleles and genotypes, per descent and for ``all``.

    A genotype is a sample's six alleles regardless of their order within a locus. The per-descent
    HyperLogLog sketches are merged for the total, so the samples are scanned only once.
    """
    precision = _HLL_PRECISION
    genotype = xxhash64(sort_array(array(*SLOTS)))
    is_first_slot = col("position") == 0
    sketches = (
        samples.withColumn("genotype", genotype)
        .select(
            "descent", "genotype", posexplode(array(*SLOTS)).alias("position", "allele")
        )
        .groupBy("descent")
        .agg(
            count_if(is_first_slot).alias("n"),
            hll_sketch_agg("allele", precision).alias("alleles"),
            hll_sketch_agg(when(is_first_slot, col("genotype")), precision).alias(
                "genotypes"
            ),
        )
    )
    estimates = sketches.rollup("descent").agg(
        F.sum("n").alias("n"),
        hll_sketch_estimate(hll_union_agg("alleles")).alias("alleles"),
        hll_sketch_estimate(hll_union_agg("genotypes")).alias("genotypes"),
    )
    return estimates.fillna({"descent": "all"})


def find_unknown_alleles(typings: DataFrame, samples: DataFrame) -> DataFrame:
    """Find alleles that appear in cleaned typings but not in any cleaned sample.

    Returns each allele's typing count, subject count and earliest ``received_at``. Both inputs may
    contain duplicates. Only the rare unknown alleles are deduplicated, not the full tables.
    """
    known_df = stage(
        unpivot_alleles(samples)
        .select("allele", lit(True).alias("is_known"))
        .distinct()
    )
    unknown_df = lookup_join(unpivot_alleles(typings), known_df, ["allele"]).filter(
        isnull("is_known")
    )
    return unknown_df.groupBy("allele").agg(
        count_distinct("typing_id").alias("typings"),
        count_distinct("subject_id").alias("subjects"),
        F.min("received_at").alias("first_received"),
    )
