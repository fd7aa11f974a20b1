import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import count, count_if, lit

from locusflow.functions.literals import create_local_dataframe
from locusflow.operators import sampling
from locusflow.plans.splits import approx_stratified_split
from tests.support import assert_same_rows, md5_prefix_hash, sorted_tuples

CLASS_SIZES = {"lone": 1, "thirty": 30, "thirty-one": 31, "large": 5000}
SAMPLES = [
    (f"{label}-{i}", label) for label, size in CLASS_SIZES.items() for i in range(size)
]


def table(spark, rows):
    return create_local_dataframe(
        spark, random.Random(0).sample(rows, len(rows)), "cellid string, descent string"
    )


def rank_by_hash(label, prefix):
    cellids = (cellid for cellid, descent in SAMPLES if descent == label)
    return enumerate(
        sorted(cellids, key=lambda cellid: md5_prefix_hash(prefix + cellid))
    )


@pytest.mark.parametrize(
    ("fraction", "seed", "max_candidates"),
    [(Fraction(1, 10), 1, 10_000), (Fraction(2, 3), 9, 1)],
)
def test_stratified_split_holds_out_first_samples_per_class_in_hash_order(
    spark, fraction, seed, max_candidates
):
    expected = [
        (cellid, label, position < math.ceil(fraction * size))
        for label, size in CLASS_SIZES.items()
        for position, cellid in rank_by_hash(label, f"{seed}:split:")
    ]
    split_df = sampling.stratified_split(
        table(spark, SAMPLES), fraction, seed, max_candidates
    )
    assert_same_rows(split_df, expected)


def test_stratified_split_breaks_hash_ties_by_id(spark, monkeypatch):
    monkeypatch.setattr(sampling, "seeded_hash", lambda *_: lit(5).cast("long"))
    rows = [(cellid, "x") for cellid in ("10", "9", "\uff21", "\U0001f600")]
    split_df = sampling.stratified_split(table(spark, rows), Fraction(3, 4), 1)
    assert sorted_tuples(split_df.filter("NOT is_test").select("cellid")) == [
        ("\U0001f600",)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_folds_are_assigned_round_robin_in_hash_order(spark):
    expected = [
        (cellid, label, position % 7 + 1)
        for label in CLASS_SIZES
        for position, cellid in rank_by_hash(label, "3:fold:")
    ]
    assert_same_rows(sampling.stratified_folds(table(spark, SAMPLES), 7, 3), expected)


def test_stable_split_test_size_is_within_tolerance(spark, medium_dir):
    split_df = approx_stratified_split(spark, medium_dir)
    for _, class_size, test_size in (
        split_df.groupBy("descent").agg(count("*"), count_if("is_test")).collect()
    ):
        assert abs(test_size - class_size / 10) <= 1 + 1.5 * math.sqrt(class_size)


def test_stable_split_preserves_assignments_when_samples_are_added(spark):
    subset_split, full_split = (
        set(
            sorted_tuples(sampling.stable_split(table(spark, rows), Fraction(1, 10), 1))
        )
        for rows in (SAMPLES[::3], SAMPLES)
    )
    assert subset_split < full_split
