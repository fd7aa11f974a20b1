"""Column expressions for allele values and the six allele slots of a sample.

A cleaned allele consists of a locus and two fields of two or three digits, so there are at most
3 * 1100 * 1100 distinct alleles. This bounds the size of any table with one row per allele.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    rlike,
    substring_index,
    when,
)

from locusflow.functions.conditions import all_of
from locusflow.schema import LOCUS_SLOTS, SLOT_LOCUS, SLOTS

# Two fields of two or three ASCII digits, each optionally surrounded by Unicode whitespace.
# Anything after a second colon is higher-resolution typing detail and is not validated.
ALLELE_PATTERN = r"(?U)^\s*[0-9]{2,3}\s*:\s*[0-9]{2,3}\s*(?::|\z)"


def is_valid_allele(value: Column | str) -> Column:
    """Check whether a raw value can be truncated to two fields. Null input returns null."""
    return rlike(value, lit(ALLELE_PATTERN))


def truncate_to_two_fields(valid_value: Column | str) -> Column:
    """Truncate a validated allele to two fields: ``" 02 : 01:01G"`` becomes ``02:01``."""
    fields = substring_index(valid_value, ":", 2)
    is_min_length = octet_length(fields) == len("02:01")
    return when(is_min_length, fields).otherwise(regexp_replace(fields, "[^0-9:]", ""))


def normalize_allele(value: Column | str) -> Column:
    """Truncate a raw value to two fields, or return null if it is invalid."""
    return when(is_valid_allele(value), truncate_to_two_fields(value))


def add_locus_prefix(slot: str) -> Column:
    """Prefix a slot's value with its locus to distinguish identical values at different loci."""
    return concat(lit(f"HLA-{SLOT_LOCUS[slot]}*"), slot)


def is_fully_typed() -> Column:
    """Check whether all six raw slots are valid. Never returns null."""
    return coalesce(all_of(is_valid_allele(slot) for slot in SLOTS), lit(False))


def is_homozygous(locus: str) -> Column:
    """Check whether both alleles of a cleaned sample are identical at a locus."""
    first_slot, second_slot = LOCUS_SLOTS[locus]
    return col(first_slot) == col(second_slot)


def carried_alleles() -> list[Column]:
    """Return a cleaned sample's six slots, with null for the second copy of a homozygous allele."""
    return [slot for a, b in LOCUS_SLOTS.values() for slot in (col(a), nullif(b, a))]
