"""Per-language perplexity thresholds, including for languages with few or no trusted documents.

Languages differ far more in their typical perplexity than in the spread of good documents around
it. Each language therefore has its own median, while deviations from the median are pooled across
languages. A language's threshold is a quantile of a mixture of its own held-out documents and the
pooled deviations around its median, which act as a prior worth a few extra documents. The prior has
little effect when there are many held-out documents and fully determines the threshold when there
are none.
"""

from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    log10,
    when,
)

from locusflow.functions.literals import array_literal
from locusflow.storage.scratch import stage

# Quantiles are computed from exact counts per band, a log-scale perplexity bucket 0.23% wide.
BANDS_PER_DECADE = 1000
_POOLED_QUANTILE_STEPS = 2000


def perplexity_to_band(perplexity: Column | str) -> Column:
    """Map a perplexity to its log-scale band. Each band includes its upper bound."""
    return ceil(BANDS_PER_DECADE * log10(perplexity))


def _build_histograms(scored_docs: DataFrame) -> DataFrame:
    """Build a histogram of perplexity bands for each language.

    Each row has the band's ``held_out`` count and its running total ``so_far``, plus the language's
    held-out total ``n`` and median band ``centre``.

    The median is weighted: each held-out document has weight 1, and all documents together share
    one additional unit of weight. No amount of low-quality text can therefore move it outside the
    range of the held-out documents.
    """
    language_window = Window.partitionBy("language")
    cumulative_window = language_window.orderBy("band")
    cumulative_fraction = F.sum("documents").over(cumulative_window) / F.sum(
        "documents"
    ).over(language_window)
    is_at_or_above_median = 2 * (col("so_far") + col("share")) >= col("n") + 1
    return (
        scored_docs.dropna(subset="band")
        .groupBy("language", "band")
        .agg(count_if("held_out").alias("held_out"), count("*").alias("documents"))
        .withColumn("so_far", F.sum("held_out").over(cumulative_window))
        .withColumn(
            "reached",
            F.max(when(col("held_out") > 0, col("band"))).over(cumulative_window),
        )
        .withColumns(
            {"n": F.sum("held_out").over(language_window), "share": cumulative_fraction}
        )
        .withColumn(
            "centre",
            F.min(when(is_at_or_above_median, col("band"))).over(language_window),
        )
    )


def _pooled_deviation_quantiles(histograms: DataFrame, quantile: float) -> list[int]:
    """Return evenly spaced quantiles of held-out deviations from the language medians, in bands.

    A small sample does not extend to the target quantile, so its deviations are scaled up assuming
    an exponential tail. Returns an empty list for fewer than two documents, since the spread cannot
    be estimated.
    """
    by_deviation = histograms.filter("held_out > 0").groupBy(
        col("band") - col("centre")
    )
    deviations, counts = (
        np.array(sorted(by_deviation.sum("held_out").collect())).reshape(-1, 2).T
    )
    if (total := counts.sum()) < 2:
        return []
    tail_scale = max(log(0.5 / (1 - quantile)) / log((total + 1) / 2), 1)
    ranks = np.arange(_POOLED_QUANTILE_STEPS + 1) * total / _POOLED_QUANTILE_STEPS
    quantiles = deviations[np.searchsorted(counts.cumsum(), ranks)]
    return np.ceil(tail_scale * quantiles).astype(int).tolist()


def compute_band_thresholds(
    scored_docs: DataFrame, quantile: float, pool_documents: float
) -> DataFrame:
    """Compute and materialise ``last_band``, the highest passing band for each language.

    ``scored_docs`` must have each document's ``language``, ``band`` and ``held_out`` flag. The
    threshold is null if there is too little data to estimate it.
    """
    histograms = stage(_build_histograms(scored_docs))
    pooled_deviations = array_literal(
        _pooled_deviation_quantiles(histograms, quantile), "long"
    )
    # Fraction of the pooled distribution needed to reach the quantile, given the language's held-out
    # documents up to this band. A fraction above 1 is unattainable and yields null.
    required_fraction = (
        quantile * (col("n") + pool_documents) - col("so_far")
    ) / pool_documents
    quantile_index = least(
        greatest(ceil(required_fraction * _POOLED_QUANTILE_STEPS), lit(0)),
        lit(_POOLED_QUANTILE_STEPS + 1),
    )
    pooled_band = col("centre") + get(pooled_deviations, quantile_index.cast("int"))
    candidate_band = when(pooled_band.isNotNull(), greatest("reached", pooled_band))
    return stage(
        histograms.groupBy("language").agg(F.min(candidate_band).alias("last_band"))
    )
