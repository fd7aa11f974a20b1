"""Parse the response log, which holds one JSON record or one failure per attempt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    get,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from locusflow.functions.barriers import compute_once
from locusflow.functions.json_values import (
    json_id_to_string,
    json_to_string_array,
    with_parsed_json,
)
from locusflow.operators.merging import latest_per_key
from locusflow.schema import LOCUS_SLOTS, RAW_VALUES

HTTP_OK = 200

# Fields whose JSON type differs between records (string, integer or array) are read as variants.
RECORD_SCHEMA = """struct<
    cellid: variant,
    source: struct<ancestry: variant>,
    typing: struct<A: variant, B: variant, C: variant>
>"""

# Sort key that orders a sample's responses from oldest to newest.
RESPONSE_ORDER = ("fetched_at", "fetch_id")


def _parse(responses: DataFrame) -> tuple[DataFrame, Column]:
    """Return the responses with a parsed ``document`` column, and the error code expression."""
    is_success = col("http_status").eqNullSafe(HTTP_OK)
    id_matches = json_id_to_string(col("document.cellid")) == col("cellid")
    error = when(~is_success, "http").when(id_matches, None).otherwise("malformed")
    return (
        with_parsed_json(responses, when(is_success, col("body")), RECORD_SCHEMA),
        error,
    )


def with_errors(responses: DataFrame) -> DataFrame:
    """Add the ``error`` column defined by ``flatten_responses``, leaving the others unchanged."""
    parsed, error = _parse(responses)
    return compute_once(parsed, {"error": error}).drop("document")


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Add ``error``, the ancestry and the first two alleles of each locus to every response.

    ``error`` is ``http`` for a failed request, ``malformed`` if the body is not the JSON record of
    the requested id, and null for a usable response. Values are set only for usable responses, and
    ``body`` is kept only for the rest. Rows are not deduplicated, so this also works on streams.
    """
    parsed, error = _parse(responses)
    field_paths = {
        "ancestry": "source.ancestry",
        **{locus: f"typing.{locus}" for locus in LOCUS_SLOTS},
    }
    arrays = {
        name: json_to_string_array(col(f"document.{path}"))
        for name, path in field_paths.items()
    }

    is_usable = isnull("error")
    values = {"ancestry": get("ancestry", 0)}
    for locus, slots in LOCUS_SLOTS.items():
        values.update(
            {slot: get(locus, position) for position, slot in enumerate(slots)}
        )
    return (
        compute_once(parsed, {"error": error, **arrays})
        .withColumns({name: when(is_usable, value) for name, value in values.items()})
        .withColumn("body", when(~is_usable, col("body")))
        .drop("document", *LOCUS_SLOTS)
    )


def usable_records(flattened: DataFrame) -> DataFrame:
    """Return the usable responses as raw table rows, plus their ordering columns."""
    return flattened.filter(isnull("error")).select(
        "cellid", *RESPONSE_ORDER, *RAW_VALUES
    )


def unusable_responses(flattened: DataFrame) -> DataFrame:
    """Return the deduplicated failed attempts with their original response bodies."""
    failed = flattened.filter(isnotnull("error"))
    return failed.select(
        "fetch_id", "cellid", "fetched_at", "http_status", "error", "body"
    ).distinct()


def latest_records(flattened: DataFrame) -> DataFrame:
    """Return the latest usable record for each sample, ignoring any later failures."""
    return latest_per_key(usable_records(flattened), ["cellid"], RESPONSE_ORDER)


def look_up_records(ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each of the distinct ``ids`` to its attempt count and latest usable record.

    Ids without a usable record are kept, with the error ``not_fetched`` if never requested and
    ``failed`` otherwise. The log is aggregated to one row per id before the join, so heavily
    retried ids do not cause skew.
    """
    attempts = responses.groupBy("cellid").agg(
        count_distinct("fetch_id").alias("attempts")
    )
    error = when(isnull("attempts"), "not_fetched").when(isnull("fetch_id"), "failed")
    return (
        ids.join(attempts, "cellid", "left")
        .join(latest_records(flatten_responses(responses)), "cellid", "left")
        .withColumns({"attempts": zeroifnull("attempts"), "error": error})
        .select("cellid", "attempts", "fetch_id", "error", *RAW_VALUES)
    )
