"""Test that approximate jobs stay within their error bounds of the exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from locusflow.plans import exploration, frequency
from tests.support import run_sql, sorted_tuples


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_allele_and_genotype_counts_are_within_five_percent(spark, data_dir):
    genotypes = defaultdict(list)
    for _, descent, *alleles in sorted_tuples(run_sql("clean_cells", data_dir)):
        for group in (descent, "all"):
            genotypes[group].append(tuple(sorted(alleles)))
    rows = exploration.approx_distinct_alleles(spark, data_dir).collect()
    assert {row.descent: row.n for row in rows} == {
        d: len(g) for d, g in genotypes.items()
    }
    for row in rows:
        distinct_genotypes = set(genotypes[row.descent])
        assert row.genotypes == pytest.approx(len(distinct_genotypes), rel=0.05, abs=2)
        assert row.alleles == pytest.approx(
            len(set().union(*distinct_genotypes)), rel=0.05, abs=2
        )


def test_approx_vocabulary_matches_top_alleles_by_carrier_count(spark, data_dir):
    carrier_counts = Counter(
        run_sql("distinct_carriers", data_dir)["allele"].to_pylist()
    )
    top_alleles = sorted(carrier_counts.items(), key=lambda item: (-item[1], item[0]))[
        :100
    ]
    expected = [(rank, *item) for rank, item in enumerate(top_alleles, 1)]
    assert (
        sorted(exploration.approx_top_vocabulary(spark, data_dir).collect()) == expected
    )


def test_score_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    normalized_scores = defaultdict(list)
    for row in run_sql("frequency_cv_predictions", data_dir).to_pylist():
        if total := row["score_asian"] + row["score_european"]:
            normalized_scores[row["descent"]].append(row["score_asian"] / total)
    rows = frequency.approx_score_quantiles(spark, data_dir).collect()
    assert len(rows) == 2 * 7
    for descent, percentile, n, estimate in rows:
        values = np.array(normalized_scores[descent])
        assert n == len(values)
        assert np.sum(values < estimate - 1e-9) <= (percentile / 100 + 0.005) * n + 1
        assert np.sum(values <= estimate + 1e-9) >= (percentile / 100 - 0.005) * n - 1
