"""Test end-to-end jobs on a raw table of 13 samples against hand-computed results."""

import pytest

from locusflow.plans.catalog import JOBS
from tests.examples import ASIAN_TYPING, EUROPEAN_TYPING, TRAINING_SAMPLES
from tests.support import add_file, assert_same_rows, md5_prefix_hash

COHORT = [tuple(line.split()) for line in TRAINING_SAMPLES.strip().splitlines()]
NON_COHORT_ROWS = [
    ("u1", "Undefined - not recorded", *EUROPEAN_TYPING),
    ("m1", "asian", "24:02:01", *ASIAN_TYPING[1:]),
    ("m2", "asian", None, *ASIAN_TYPING[1:]),
    ("m3", "", "NA", *ASIAN_TYPING[1:]),
    ("n1", None, *["99:01"] * 6),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    add_file(
        data_dir,
        "raw_cells",
        [*COHORT, *NON_COHORT_ROWS, COHORT[0], NON_COHORT_ROWS[1]],
    )
    add_file(
        data_dir, "holdout_ids", zip(["e1", "e1", " e2", None, "u1", "a4", "unknown"])
    )
    return lambda name: JOBS[name](spark, str(data_dir))


def test_descent_distribution_breaks_ties_by_name(run):
    expected = [("Asian", 4, 1), ("European", 4, 2), ("Undefined", 1, 3)]
    assert_same_rows(run("descent_distribution"), expected)


def test_homozygosity_rates_per_locus(run):
    counts = {
        "European": (4, [1, 0, 0]),
        "Asian": (4, [2, 1, 1]),
        "Undefined": (1, [0, 0, 0]),
    }
    expected = [
        (descent, locus, n, homozygous, 100 * homozygous / n)
        for descent, (n, per_locus) in counts.items()
        for locus, homozygous in zip("ABC", per_locus)
    ]
    assert_same_rows(run("homozygosity_rates"), expected)


def test_allele_prevalence_reports_only_european_marker_carriers(run):
    test_id = min(
        ["e1", "e2", "e3", "e4"],
        key=lambda cellid: md5_prefix_hash(f"1:split:{cellid}"),
    )
    expected_if_carrier_held_out = [
        ("train", "European", 2, 3, 200 / 3),
        ("test", "European", 1, 1, 100.0),
    ]
    expected = (
        [("train", "European", 3, 3, 100.0)]
        if test_id == "e3"
        else expected_if_carrier_held_out
    )
    assert_same_rows(run("allele_prevalence"), expected)


def test_holdout_ids_split_the_cohort(run):
    assert_same_rows(run("select_holdout").select("cellid"), zip(["e1", "a4"]))
    remaining_ids = zip(["e2", "e3", "e4", "a1", "a2", "a3"])
    assert_same_rows(run("anti_join_holdout").select("cellid"), remaining_ids)


def test_column_quality_counts_missing_invalid_and_normalized_alleles(run):
    expected = [("hla_a_1", 1, 1, 11, 1, 6, "NA"), ("hla_c_2", 0, 0, 13, 0, 6, None)]
    assert_same_rows(
        run("allele_column_quality").filter("slot IN ('hla_a_1', 'hla_c_2')"), expected
    )


def test_unmatched_ancestry_counts_affected_samples(run):
    assert_same_rows(run("unmatched_ancestry"), [("asian", 2, 1, 1), ("", 1, 0, 2)])


def test_scores_samples_with_unknown_descent(run):
    expected = [
        ("u1", 6, 4 / 5 * 1 / 2, 0.0, "European"),
        ("m1", 6, 0.0, 3 / 4 * 3 / 4 * 2 / 3, "Asian"),
        ("n1", 0, 1.0, 1.0, "Asian"),
    ]
    assert_same_rows(run("predict_unknown_descent"), expected)
