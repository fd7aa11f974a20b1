"""Check whether index listings are complete by following their pagination cursors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    struct,
    try_element_at,
    when,
)

from locusflow.operators.joins import lookup_join
from locusflow.storage.scratch import stage

MAX_PAGES_IN_ONE_ROW = 1000
_PAGE_KEY = ["listing_id", "request"]


def walk_listings(
    parsed_pages: DataFrame,
    first_request: str,
    max_pages_in_one_row: int = MAX_PAGES_IN_ONE_ROW,
) -> DataFrame:
    """Traverse each listing's parsed pages from ``first_request`` and report the outcome.

    ``outcome`` is ``complete`` if the traversal reaches a page with no cursor. Otherwise
    ``stop_request`` is the request to resume from, and its page is ``missing``, ``malformed`` or
    already visited (``loop``).
    """
    pages = stage(
        parsed_pages.select(*_PAGE_KEY, "error", "next_request", "cellids").distinct()
    )
    links = pages.filter(isnull("error")).select(*_PAGE_KEY, "next_request")
    reachable_pages = stage(
        _find_reachable_pages(links, first_request, max_pages_in_one_row)
    )

    valid_counts = pages.groupBy("listing_id").agg(
        count_if(isnull("error")).alias("sound")
    )
    reachable_counts = reachable_pages.groupBy("listing_id").agg(
        count("*").alias("pages_read")
    )
    id_counts = (
        pages.join(reachable_pages, _PAGE_KEY, "left_semi")
        .select("listing_id", explode("cellids").alias("cellid"))
        .groupBy("listing_id")
        .agg(count_distinct("cellid").alias("ids"))
    )
    start_requests = valid_counts.select(
        "listing_id", lit(first_request).alias("request")
    )
    return (
        valid_counts.join(
            _find_stop_requests(start_requests, reachable_pages, pages),
            "listing_id",
            "left",
        )
        .join(reachable_counts, "listing_id", "left")
        .join(id_counts, "listing_id", "left")
        .fillna({"outcome": "complete", "pages_read": 0, "ids": 0})
        .withColumn("pages_unreached", col("sound") - col("pages_read"))
        .select(
            "listing_id",
            "outcome",
            "stop_request",
            "pages_read",
            "ids",
            "pages_unreached",
        )
    )


def _find_stop_requests(
    start_requests: DataFrame, reachable_pages: DataFrame, pages: DataFrame
) -> DataFrame:
    """For each incomplete listing, return the request that is repeated or has no valid page."""
    cursors = reachable_pages.select(
        "listing_id", col("next_request").alias("request")
    ).dropna()
    outcome = (
        when(isnull("is_saved"), "missing")
        .when(isnotnull("error"), "malformed")
        .when(col("count") > 1, "loop")
    )
    return (
        start_requests.unionByName(cursors)
        .groupBy(_PAGE_KEY)
        .count()
        .join(
            pages.select(*_PAGE_KEY, "error", lit(True).alias("is_saved")),
            _PAGE_KEY,
            "left",
        )
        .select(
            "listing_id", outcome.alias("outcome"), col("request").alias("stop_request")
        )
        .dropna(subset="outcome")
    )


def _find_reachable_pages(
    links: DataFrame, first_request: str, max_pages_in_one_row: int
) -> DataFrame:
    """Return the page links that are reachable from ``first_request``."""
    page_counts = links.groupBy("listing_id").agg(count("*").alias("length"))
    long_listings = stage(page_counts.filter(col("length") > max_pages_in_one_row))
    [[max_length]] = long_listings.agg(F.max("length")).collect()
    if max_length is None:
        return _walk_within_rows(links, first_request)
    joined_df = lookup_join(links, long_listings, ["listing_id"])
    short_df = joined_df.filter(isnull("length"))
    long_df = joined_df.filter(isnotnull("length"))
    return _walk_within_rows(short_df, first_request).unionByName(
        _walk_by_pointer_doubling(long_df.drop("length"), first_request, max_length)
    )


def _walk_within_rows(links: DataFrame, first_request: str) -> DataFrame:
    """Traverse listings known to be small by aggregating each one's cursors into a single map.

    The traversal takes one step per page, which is enough to reach the last page or a cycle.
    """
    cursors = col("cursors")

    def append_next(path: Column, _: Column) -> Column:
        return array_append(path, try_element_at(cursors, element_at(path, -1)))

    initial_path = array(lit(first_request)).cast("array<string>")
    requests = array_intersect(
        aggregate(map_keys(cursors), initial_path, append_next), map_keys(cursors)
    )
    link = struct("request", "next_request")
    return (
        links.groupBy("listing_id")
        .agg(map_from_entries(collect_list(link)).alias("cursors"))
        .select("listing_id", "cursors", explode(requests).alias("request"))
        .select(*_PAGE_KEY, try_element_at(cursors, "request").alias("next_request"))
    )


def _walk_by_pointer_doubling(
    links: DataFrame, first_request: str, max_length: int
) -> DataFrame:
    """Traverse listings of any size by pointer doubling, in about log2(max_length) iterations.

    Before iteration i, pages fewer than 2**i hops from the start are marked ``reached``, and
    ``ahead`` points to the page 2**i hops away. Each iteration marks the pages that reached pages
    point to, then doubles every pointer's jump distance.
    """
    state = links.withColumns(
        {"ahead": col("next_request"), "reached": col("request") == first_request}
    )
    for _ in range((max_length - 1).bit_length()):
        state = stage(state)
        pointers = (
            state.select(*_PAGE_KEY, "ahead")
            .dropna()
            .toDF("listing_id", "ahead", "twice_ahead")
        )
        reached_targets = (
            state.filter("reached")
            .select(
                "listing_id", col("ahead").alias("request"), lit(True).alias("arrived")
            )
            .distinct()
        )
        state = (
            lookup_join(state, pointers, ["listing_id", "ahead"])
            .join(reached_targets, _PAGE_KEY, "left")
            .select(
                *_PAGE_KEY,
                "next_request",
                col("twice_ahead").alias("ahead"),
                coalesce("arrived", "reached").alias("reached"),
            )
        )
    return state.filter("reached").select(*_PAGE_KEY, "next_request")
