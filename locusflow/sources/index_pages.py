"""Parse saved pages of the source's paginated id index.

A listing is one full crawl of the index. It starts at ``FIRST_REQUEST``, and each page contains
the cursor for the next one. Pages are keyed by listing and request.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    count_distinct,
    explode_outer,
    isnull,
    transform,
    when,
)

from locusflow.functions.json_values import json_id_to_string, with_parsed_json

FIRST_REQUEST = "?limit=1000"
PAGE_SCHEMA = "struct<data: array<struct<cellid: variant>>, meta: struct<next: string>>"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each row's body into ``error``, ``entries``, ``cellids`` and ``next_request``.

    ``error`` is ``not_json`` if the body is not a single JSON object, or ``no_data`` if the object
    has no ``data`` array; in both cases the other parsed columns are null. Entries without a valid
    id are counted in ``entries`` but omitted from ``cellids``. Duplicate rows are preserved.
    """
    entries = col("document.data")
    error = when(isnull("document"), "not_json").when(entries.isNull(), "no_data")
    cellids = array_compact(
        transform(entries, lambda entry: json_id_to_string(entry["cellid"]))
    )
    return with_parsed_json(pages, col("body"), PAGE_SCHEMA).select(
        "listing_id",
        "request",
        error.alias("error"),
        array_size(entries).alias("entries"),
        cellids.alias("cellids"),
        when(entries.isNotNull(), col("document.meta.next")).alias("next_request"),
    )


def audit_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per page with its error, entry count, distinct id count and cursor."""
    id_count = array_size(array_distinct("cellids")).alias("ids")
    return parsed_pages.select(
        "listing_id", "request", "error", "entries", id_count, "next_request"
    ).distinct()


def listed_ids(parsed_pages: DataFrame) -> DataFrame:
    """Return the distinct ids across all valid pages."""
    return (
        parsed_pages.select(explode_outer("cellids").alias("cellid"))
        .dropna()
        .distinct()
    )


def count_mentions(parsed_pages: DataFrame) -> DataFrame:
    """Count the entries and distinct listings in which each id appears."""
    pages = parsed_pages.select("listing_id", "request", "cellids").distinct()
    return (
        pages.select("listing_id", explode_outer("cellids").alias("cellid"))
        .dropna(subset="cellid")
        .groupBy("cellid")
        .agg(
            count("*").alias("mentions"), count_distinct("listing_id").alias("listings")
        )
    )
