import random
from collections import Counter
from fractions import Fraction

from locusflow.functions.literals import create_local_dataframe
from locusflow.operators import panels
from locusflow.plans.exploration import population_allele_panel
from tests.support import add_file, assert_same_rows


def build_reference_panel(descent, samples, target_coverage):
    uncovered, n = samples, len(samples)
    for rank in range(1, n + 1):
        gains = Counter(allele for sample in uncovered for allele in sample)
        best_allele = min(gains, key=lambda allele: (-gains[allele], allele))
        uncovered = [sample for sample in uncovered if best_allele not in sample]
        num_covered = n - len(uncovered)
        yield descent, rank, best_allele, gains[
            best_allele
        ], num_covered, n, 100 * num_covered / n
        if num_covered >= target_coverage * n:
            return


def test_panel_stops_at_exact_target_coverage_and_deduplicates_samples(spark, tmp_path):
    def make_samples(prefix, count, ancestry, allele):
        return [(f"{prefix}{n}", ancestry, *[allele] * 6) for n in range(count)]

    rows = (
        make_samples("a", 19, "Asian", "01:01")
        + make_samples("b", 1, "Asian", "02:01") * 30
    )
    rows += make_samples("c", 1, "African", "03:01") + make_samples(
        "d", 50, "Undefined", "04:01"
    )
    add_file(tmp_path, "raw_cells", rows)
    expected = [
        ("Asian", 1, "HLA-A*01:01", 19, 19, 20, 95.0),
        ("African", 1, "HLA-A*03:01", 1, 1, 1, 100.0),
        ("all", 1, "HLA-A*01:01", 19, 19, 21, 1900 / 21),
        ("all", 2, "HLA-A*02:01", 1, 20, 21, 2000 / 21),
    ]
    assert_same_rows(population_allele_panel(spark, str(tmp_path)), expected)


def test_long_panels_with_many_ties_match_greedy_reference(spark, monkeypatch):
    rng = random.Random(4)

    def make_group(count, draw_allele):
        return [
            sorted({f"{draw_allele():03d}" for _ in range(6)}) for _ in range(count)
        ]

    groups = {
        "flat": make_group(60, lambda: rng.randrange(200)),
        "steep": make_group(900, lambda: int(900 ** rng.random())),
    }
    rows = [
        (descent, sample) for descent, samples in groups.items() for sample in samples
    ]
    ranking_calls = []
    original_rankings = panels._rankings
    monkeypatch.setattr(
        panels, "_rankings", lambda df: ranking_calls.append(1) or original_rankings(df)
    )

    samples_df = create_local_dataframe(
        spark, rows, "descent string, alleles array<string>"
    )
    expected = [
        row for item in groups.items() for row in build_reference_panel(*item, 1)
    ]
    assert_same_rows(panels.build_greedy_panels(samples_df, Fraction(1)), expected)
    assert len(ranking_calls) < max(row[1] for row in expected) / 2
