"""Column expressions that map ancestry strings to descents, and descents to class labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from locusflow.functions.conditions import first_match
from locusflow.schema import DESCENTS


def last_matching_prefix(text: Column, rules: Sequence[tuple[str, object]]) -> Column:
    """Return the value of the last (prefix, value) rule that matches ``text``, or null.

    Prefixes are literal and case-sensitive, and the text is not trimmed.
    """
    return first_match(
        (text.startswith(prefix), value) for prefix, value in reversed(rules)
    )


def descent_from_ancestry(
    ancestry: Column, descents: Sequence[str] = DESCENTS
) -> Column:
    """Return the descent whose label is a prefix of the ancestry string, or null."""
    return last_matching_prefix(ancestry, [(label, label) for label in descents])


def descent_to_label(descent: Column, classes: Sequence[str]) -> Column:
    """Encode a descent as 0 for the first class, 1 for the second, and null otherwise."""
    return when(descent == classes[0], 0).when(descent == classes[1], 1)


def prediction_to_class(is_positive: Column, classes: Sequence[str]) -> Column:
    """Map a boolean prediction to the second class if true, the first if false, else null."""
    return when(is_positive, classes[1]).when(~is_positive, classes[0])
