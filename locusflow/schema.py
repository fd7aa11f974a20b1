"""Column names and labels of the sample tables.

A sample has two alleles at each of the loci A, B and C. The six columns that hold them are called
slots, and the ancestry group derived from a sample's free-text ancestry is called its descent.
"""

import re

from pyspark.sql.types import StringType, StructField, StructType

LOCUS_SLOTS = {
    "A": ("hla_a_1", "hla_a_2"),
    "B": ("hla_b_1", "hla_b_2"),
    "C": ("hla_c_1", "hla_c_2"),
}
SLOT_LOCUS = {slot: locus for locus, slots in LOCUS_SLOTS.items() for slot in slots}
SLOTS = tuple(SLOT_LOCUS)

RAW_VALUES = ("ancestry", *SLOTS)
RAW_COLUMNS = ("cellid", *RAW_VALUES)
RAW_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_COLUMNS])
CLEAN_COLUMNS = ("cellid", "descent", *SLOTS)

# Ancestry group labels. Free-text ancestry values are mapped to a group by prefix match.
DESCENTS = (
    "Admixed",
    "African",
    "Asian",
    "European",
    "Greater Middle Eastern",
    "Hispanic or Latin American",
    "Native American",
    "Oceanian",
    "Aboriginal Australian",
    "Undefined",
)
UNDEFINED = "Undefined"


def safe_name(text: str) -> str:
    """Normalise an allele or label to a column name: ``HLA-A*02:01`` becomes ``hla_a_02_01``."""
    return re.sub(r"[^0-9a-z]", "_", text.lower())


def class_column(prefix: str, descent: str) -> str:
    """Build a per-class column name, such as ``p_european`` or ``score_asian``."""
    return f"{prefix}_{safe_name(descent)}"
