"""Strict JSON parsing, and accessors for fields whose type varies between documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from locusflow.functions.barriers import compute_once

# Match an integer that may overflow 64 bits, and the JSON text up to the next one outside a string.
_LONG_INTEGER = r"-?[1-9][0-9]{18,}+(?![.eE]|\s*+:)"
_UP_TO_LONG_INTEGER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{_LONG_INTEGER})[0-9.eE+-]++)*+)({_LONG_INTEGER})'


def _quote_long_integers(text: Column) -> Column:
    """Quote large integers, which would otherwise parse like decimals and could lose precision."""
    quoted = regexp_replace(text, _UP_TO_LONG_INTEGER, '$1"$2"')
    return when(text.rlike("[0-9]{19}"), quoted).otherwise(text)


def with_parsed_json(df: DataFrame, text: Column, schema: str) -> DataFrame:
    """Parse the text into a ``document`` struct column, null unless it is exactly one JSON object.

    Fields that are missing or do not match ``schema`` are null. Spark's JSON readers ignore
    anything after the first value, so the text is wrapped in an array with its own hash appended as
    a sentinel. The sentinel is the second element only if the text is exactly one JSON value.
    """
    sentinel = xxhash64(text)
    elements = (_quote_long_integers(text), lit(","), sentinel.cast("string"))
    parsed_array = try_parse_json(concat(lit("["), *elements, lit("]")))
    is_single_value = try_variant_get("document", "$[1]", "long") == sentinel
    document = when(is_single_value, try_variant_get("document", "$[0]", schema))
    return compute_once(
        compute_once(df, {"document": parsed_array}), {"document": document}
    )


def json_id_to_string(variant: Column) -> Column:
    """Cast a JSON string or integer to a string. Any other type returns null."""
    return when(
        schema_of_variant(variant).isin("STRING", "BIGINT"), variant.cast("string")
    )


def json_to_string_array(variant: Column) -> Column:
    """Cast a JSON array to an array of strings. Other values become a single-element array."""
    return coalesce(
        variant.try_cast("array<string>"), array(variant.try_cast("string"))
    )
