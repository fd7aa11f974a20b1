"""Helpers for combining boolean column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(or_, conditions, lit(False))


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first matching (condition, value) case, or null if none match."""
    case_expr = when(lit(False), None)
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr
