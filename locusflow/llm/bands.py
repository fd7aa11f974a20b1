"""Histogram-based top-k selection that avoids shuffling each partition's top rows to one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, log2

_BANDS_PER_DOUBLING = 32


def top_score_filter(df: DataFrame, score: Column, max_rows: int) -> Column:
    """Build a predicate selecting at most ``max_rows`` top-scoring rows of a materialized table.

    Positive scores are counted in log-scale bands about 2% wide, and bands are never split. Only
    the band counts are collected, and their number grows logarithmically with the score range.
    """
    band = floor(_BANDS_PER_DOUBLING * log2(score))
    cumulative_rows = 0
    for band_index, row_count in sorted(
        df.groupBy(band).count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > max_rows:
            return band > band_index
    return lit(True)
