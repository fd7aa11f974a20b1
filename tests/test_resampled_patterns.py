import re
from collections import defaultdict

import numpy as np

from locusflow.functions.lanes import PackedCounters
from locusflow.functions.literals import create_local_dataframe
from locusflow.models import knn
from locusflow.storage.scratch import stage
from tests.support import get_executed_plan


def test_shuffles_narrow_rows_and_splits_hot_pattern_into_partial_sums(
    spark, monkeypatch
):
    staged = []

    def stage_spy(df):
        staged.append((get_executed_plan(df), stage(df)))
        return staged[-1][1]

    monkeypatch.setattr(knn, "stage", stage_spy)
    monkeypatch.setattr(knn, "_SAMPLES_PER_TASK", 50)
    draws = np.random.default_rng(10).choice([0, 1, 2, 15, 16, 255], (400, 3)).tolist()
    rows = [
        (str(i), [1] if i % 4 else [2, 3 + i % 7], i % 3 % 2, i % 10 == 0, sample_draws)
        for i, sample_draws in enumerate(draws)
    ]
    schema = "cellid string, features array<int>, label int, is_test boolean, draws array<int>"
    samples_df = create_local_dataframe(spark, rows, schema)
    bootstrap_df = samples_df.filter("NOT is_test").drop("is_test")
    packer = PackedCounters(5, 10**8)
    patterns_df = knn._resampled_patterns(
        samples_df.drop("draws"), bootstrap_df, packer, len(rows)
    )

    expected = defaultdict(lambda: np.zeros(10, int))
    for _, features, label, is_test, sample_draws in rows:
        counts = [*sample_draws, 1, 1, *(count == 0 for count in sample_draws), 1, 0]
        expected[tuple(features), label] += [0] * 9 + [1] if is_test else counts
    counter_exprs = [
        *packer.unpack(packer.words("weights")),
        *packer.unpack(packer.words("cases")),
    ]
    actual = patterns_df.selectExpr(
        "query", "features", "label", *counter_exprs
    ).collect()
    assert sorted((tuple(row[1]), *row[2:]) for row in actual) == sorted(
        (*key, *sums.tolist()) for key, sums in expected.items()
    )
    assert len({row.query for row in actual}) == len(actual)

    plan, partial_sums_df = staged[0]
    assert re.search(r"partial_sum.*\n.*Exchange hashpartitioning\(features", plan)
    assert partial_sums_df.filter("features = array(1) AND label = 0").count() > 1
