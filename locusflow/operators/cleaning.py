"""Clean raw rows into samples with six valid, locus-prefixed alleles and a descent label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, left, length, when

from locusflow.functions.alleles import (
    is_fully_typed,
    is_valid_allele,
    normalize_allele,
    truncate_to_two_fields,
    add_locus_prefix,
)
from locusflow.functions.barriers import compute_once
from locusflow.functions.conditions import all_of, any_of
from locusflow.functions.descent import descent_from_ancestry, last_matching_prefix
from locusflow.functions.literals import array_literal
from locusflow.operators.joins import lookup_join
from locusflow.operators.merging import latest_per_key
from locusflow.schema import CLEAN_COLUMNS, DESCENTS, SLOTS
from locusflow.storage.scratch import stage

MAX_INLINE_RULES = 200


def normalize_alleles(df: DataFrame) -> DataFrame:
    """Truncate each allele to two fields and set invalid values to null. No rows are dropped."""
    return df.withColumns({slot: normalize_allele(slot) for slot in SLOTS})


def complete_cases(df: DataFrame) -> DataFrame:
    """Filter to rows with six valid alleles and truncate each allele to two fields."""
    complete_df = df.filter(all_of(is_valid_allele(slot) for slot in SLOTS))
    return complete_df.withColumns(
        {slot: truncate_to_two_fields(slot) for slot in SLOTS}
    )


def prefix_loci(df: DataFrame) -> DataFrame:
    """Prefix each allele with its slot's locus, e.g. ``02:01`` to ``HLA-A*02:01`` for locus A."""
    return df.withColumns({slot: add_locus_prefix(slot) for slot in SLOTS})


def mark_complete(df: DataFrame) -> DataFrame:
    """Add ``is_complete``, clean the alleles of complete rows and set all others to null."""
    truncated = {
        slot: when(col("is_complete"), truncate_to_two_fields(slot)) for slot in SLOTS
    }
    return prefix_loci(
        compute_once(df, {"is_complete": is_fully_typed()}).withColumns(truncated)
    )


def label_descent(raw_df: DataFrame, descents: Sequence[str] = DESCENTS) -> DataFrame:
    """Add ``descent`` based on the ``ancestry`` prefix, or null if no label matches."""
    return raw_df.withColumn(
        "descent", descent_from_ancestry(col("ancestry"), descents)
    )


def drop_unlabelled(raw_df: DataFrame, descents: Sequence[str] = DESCENTS) -> DataFrame:
    """Filter to the given descents using a predicate that is pushed down to the Parquet scan."""
    ancestry = col("ancestry")
    return raw_df.filter(any_of(ancestry.startswith(label) for label in descents))


def select_usable_rows(
    raw_df: DataFrame, descents: Sequence[str] = DESCENTS
) -> DataFrame:
    """Filter to fully typed rows of the given descents, then truncate alleles and add ``descent``.

    The result is not deduplicated.
    """
    return label_descent(complete_cases(drop_unlabelled(raw_df, descents)), descents)


def clean(raw_df: DataFrame, descents: Sequence[str] = DESCENTS) -> DataFrame:
    """Return deduplicated, fully typed samples of the given descents with locus-prefixed alleles.

    Raw rows that share a ``cellid`` must be exact duplicates. Deduplication runs after filtering
    and truncation, so the only shuffle moves fewer, narrower rows.
    """
    return prefix_loci(
        select_usable_rows(raw_df, descents).select(*CLEAN_COLUMNS).distinct()
    )


def clean_ids(raw_df: DataFrame, descents: Sequence[str] = DESCENTS) -> DataFrame:
    """Return the ``cellid`` and ``descent`` columns of ``clean`` without shuffling the alleles."""
    return select_usable_rows(raw_df, descents).select("cellid", "descent").distinct()


def select_cohort(samples: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Filter cleaned samples to the given descents."""
    return samples.filter(col("descent").isin(*classes))


def apply_descent_rules(
    raw_df: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Assign each sample the ``rule_no`` and ``descent`` of the last rule matching its ancestry.

    A small rule table is inlined as a conditional expression. A larger one is equi-joined to the
    ancestry's prefixes, with one prefix generated for each distinct rule prefix length.
    """
    sorted_rules = sorted(
        rules.select("rule_no", "prefix_text", "descent").take(max_inline_rules + 1)
    )
    if len(sorted_rules) > max_inline_rules:
        return _join_descent_rules(raw_df, rules)

    def get_rule_value(column: str, dtype: str) -> Column:
        choices = [(rule.prefix_text, rule[column]) for rule in sorted_rules]
        return last_matching_prefix(col("ancestry"), choices).cast(dtype).alias(column)

    rule_columns = get_rule_value("rule_no", "long"), get_rule_value(
        "descent", "string"
    )
    return raw_df.select("cellid", *rule_columns).distinct()


def _join_descent_rules(raw_df: DataFrame, rules: DataFrame) -> DataFrame:
    latest_rules = stage(latest_per_key(rules, ["prefix_text"], ["rule_no"]))
    lengths = [
        row[0]
        for row in latest_rules.select(length("prefix_text")).distinct().collect()
    ]
    prefixes = raw_df.withColumn(
        "length", explode(array_literal(lengths, "int"))
    ).select("cellid", left("ancestry", "length").alias("prefix_text"))
    matches = lookup_join(prefixes.distinct(), latest_rules, ["prefix_text"])
    return latest_per_key(
        matches.select("cellid", "rule_no", "descent"), ["cellid"], ["rule_no"]
    )
